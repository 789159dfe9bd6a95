"""Groups of near-duplicate documents by the Jaccard similarity of their word shingles.

An exact similarity join with adaptive multi-match prefixes.  The shingles of a
document are put in one corpus-wide order, rare ones first, by a sketch of
their counts.  Two documents as similar as asked must share at least k of the
first p + k shingles, for any k, where p is the number in which they may
differ.  Each document takes the k that promises the fewest candidates: a
longer prefix finds more documents that share one shingle, but must share more
of them.  Bitmaps of the whole sets rule out most candidates that differ too
much, and the others are verified on their whole sets.

Documents with equal sets are one node of the join.  Candidates are first
verified against one hub for each document, which joins most large groups;
only shingles that still hold documents of different components are searched
pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogkit.llm.grams import run_hashes, word_hashes
from catalogkit.llm.tables import stored, text_or_empty
from catalogkit.operators.graph import star_forest

SKETCH_BITS = 18
MOST_MATCHES = 6

#: 64-bit words of the bitmap of a set.
BITMAP_WORDS = 4

#: The most rows of two numbers each that are sent to every task.
BROADCAST_ROWS = 200_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _shingles(hashed: np.ndarray, size: int) -> np.ndarray:
    """Distinct shingle hashes in order; a shorter text is one shingle."""
    hashed = hashed.view(np.uint64)
    return np.unique(run_hashes(hashed, min(size, len(hashed)))) if len(hashed) else hashed


def _lowered_hashes() -> Column:
    return word_hashes(F.translate(text_or_empty(), UPPER, LOWER))


def _node(shingles: np.ndarray) -> int:
    """One number for a whole set."""
    mixed = shingles * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(31)
    return int(np.sum(mixed * (shingles | np.uint64(1)), dtype=np.uint64).view(np.int64))


def _bitmap(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each bit; a shingle that only one of two sets has flips one bit."""
    bits = 64 * BITMAP_WORDS
    odd = np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def shingle_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many documents hold a shingle of each hash bucket, over the whole corpus."""

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << SKETCH_BITS, np.int64)
        for frame in frames:
            for h in frame["hashes"]:
                buckets = (_shingles(h, size) >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)
                own, many = np.unique(buckets, return_counts=True)  # they come in order
                total[own] += many
        bucket = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": bucket, "count": total[bucket]})

    found = (
        docs.select(_lowered_hashes().alias("hashes")).mapInPandas(partial, "bucket long, count long")
        .groupBy("bucket").agg(F.sum("count").alias("count")).toPandas()
    )
    counts = np.zeros(1 << SKETCH_BITS, np.int64)
    counts[found["bucket"].to_numpy()] = found["count"].to_numpy()
    return counts


def adaptive_prefix(shingles: np.ndarray, counts: np.ndarray, percent: int) -> tuple[int, np.ndarray]:
    """The number of matches to ask for, and the prefix in which they must lie.

    A prefix for k matches has k - 1 more shingles than one for a single match.
    At most sum / k documents can hold k of its shingles, where sum counts the
    documents of each shingle beyond what a bucket holds anyway.
    """
    rarity = counts[shingles >> np.uint64(64 - SKETCH_BITS)]
    order = np.lexsort((shingles, rarity))
    may_differ = len(shingles) - -(-percent * len(shingles) // 100)
    most = min(MOST_MATCHES, len(shingles) - may_differ)
    beyond = np.cumsum(rarity[order] - rarity[order[0]])
    cost = [beyond[may_differ + k - 1] / k + may_differ + k for k in range(1, most + 1)]
    matches = int(np.argmin(cost)) + 1
    return matches, shingles[order[: may_differ + matches]]


def _can_reach(n: str, alone: Column, other_n: str, other_alone: Column, percent: int) -> Column:
    """Whether two sets can be similar enough, given how many shingles of each the other lacks."""
    most_shared = F.least(F.col(n) - alone, F.col(other_n) - other_alone)
    least_union = F.greatest(F.col(n) + other_alone, F.col(other_n) + alone)
    return 100 * most_shared >= percent * least_union


def _few_differ(n: str, bitmap: str, other_n: str, other_bitmap: str, percent: int) -> Column:
    """Whether two sets can be similar enough, as they differ in at least as many shingles as their bitmaps in bits."""
    differ = sum(
        (F.bit_count(F.col(bitmap)[i].bitwiseXOR(F.col(other_bitmap)[i])) for i in range(BITMAP_WORDS)), F.lit(0)
    )
    return (100 + percent) * differ <= (100 - percent) * (F.col(n) + F.col(other_n))


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("src", "dst")).alias("node")).distinct()


def _similar_pairs(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The (src, dst) of `pairs` whose whole sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        def one(x: np.ndarray, y: np.ndarray) -> bool:
            both = np.concatenate([x, y])
            both.sort()
            shared = int(np.count_nonzero(both[1:] == both[:-1]))
            return 100 * shared >= percent * (len(both) - shared)

        return pd.Series([one(x, y) for x, y in zip(a, b, strict=True)], dtype=bool)

    return (
        pairs.join(sets.select(F.col("node").alias("src"), F.col("shingles").alias("_a")), "src")
        .join(sets.select(F.col("node").alias("dst"), F.col("shingles").alias("_b")), "dst")
        .where(similar("_a", "_b"))
        .select("src", "dst")
    )


def with_hubs(tokens: DataFrame) -> DataFrame:
    """(node, hub): each document of a shingle with the one that has the fewest shingles to itself before it.

    A window needs one shuffle, where joining the hubs to the shingles would need two.
    """
    first = F.min(F.struct("alone", "node")).over(Window.partitionBy("token"))
    return tokens.select("node", first["node"].alias("hub")).where("node != hub")


def of_several_groups(placed: DataFrame) -> DataFrame:
    """The rows of `placed` whose shingle lies in more than one group, found in one shuffle."""
    holders = Window.partitionBy("token")
    several = F.min("group").over(holders) != F.max("group").over(holders)
    return placed.withColumn("_several", several).where("_several").drop("_several")


def group_near_duplicates(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of `percent` or more.

    Words are runs of characters between ASCII white space, A-Z in lower case;
    `size` consecutive ones make a shingle, and a shorter text is one shingle.
    Returns doc_id, n_shingles and component_id, the smallest doc_id that links
    reach, one row per input row.  Texts without words, null ones included,
    link with nothing.  Rows with a null id take part; a component of such rows
    alone has a null id.
    """
    counts = shingle_counts(docs, size)

    @F.pandas_udf("node long, n_shingles long, matches int, prefix array<bigint>, bitmap array<bigint>")
    def described(hashes: pd.Series) -> pd.DataFrame:
        rows = []
        for hashed in hashes:
            shingles = _shingles(hashed, size)
            if len(shingles):
                matches, prefix = adaptive_prefix(shingles, counts, percent)
                rows.append((_node(shingles), len(shingles), matches, prefix.view(np.int64), _bitmap(shingles)))
            else:
                rows.append((None, 0, 0, None, None))
        node, count, matches, prefix, bitmap = zip(*rows, strict=True)
        return pd.DataFrame({  # a plain column of numbers and None would turn to floats
            "node": pd.array(node, "Int64"), "n_shingles": count, "matches": matches, "prefix": prefix,
            "bitmap": bitmap,
        })

    table = stored(
        docs.select("doc_id", described(_lowered_hashes()).alias("_d")).select("doc_id", "_d.*"), "shingle-prefixes"
    )
    nodes = table.where("node is not null").groupBy("node", "n_shingles").agg(
        F.first("matches").alias("matches"), F.first("prefix").alias("prefix"), F.first("bitmap").alias("bitmap"))
    # There are many rows of shingles, so what describes a whole document joins them late.
    tokens = nodes.select("node", F.posexplode("prefix").alias("place", "token")).repartition("token")
    # As this reads every column of `tokens`, though the nodes would do, both sides of the join share one shuffle.
    shared = tokens.groupBy("token").agg(
        F.min("node").alias("_1"), F.max("node").alias("_2"), F.max("place").alias("_place")
    ).where("_1 != _2 and _place >= 0")
    # Shingles ahead of a shared one that no other prefix holds are in no document found through it.
    in_order = Window.partitionBy("node").orderBy("place")
    ahead = F.col("place") + 1 - F.row_number().over(in_order)
    tokens = stored(
        tokens.join(shared.select("token"), "token").select(
            "token", "node", ahead.alias("alone"), F.lag("token").over(in_order).alias("last")
        ),
        "shared-shingles",
    )

    # Each document meets the hub that it shares the most shingles with.
    whole = nodes.select("node", "n_shingles", "matches", "bitmap")
    hub = whole.toDF("hub", "_n", "_m", "_b")
    hubs = stored(
        with_hubs(tokens)
        .groupBy("node", "hub").agg(F.count("*").alias("common"))
        .join(whole, "node").join(hub, "hub")
        .where(
            (F.col("common") >= F.least("matches", "_m")) & _can_reach("n_shingles", F.lit(0), "_n", F.lit(0), percent)
            & _few_differ("n_shingles", "bitmap", "_n", "_b", percent)
        )
        .groupBy("node").agg(F.max_by("hub", "common").alias("hub"))
        .select(F.col("node").alias("src"), F.col("hub").alias("dst")),
        "hub-pairs",
    )
    sets = _whole_sets(docs, table, _ends(hubs), size)
    near_hubs = stored(_similar_pairs(hubs, sets, percent), "hub-links")
    stars = star_forest(near_hubs)

    # What is left: shingles that lie in more than one component.
    placed = tokens.join(stars.select(F.col("a").alias("node"), F.col("b").alias("_s")), "node", "left").withColumn(
        "group", F.coalesce("_s", "node")
    )
    open_tokens = of_several_groups(placed).join(whole.drop("matches"), "node")
    a, b = open_tokens.alias("a"), open_tokens.alias("b")
    pairs = (
        a.join(
            b,
            (F.col("a.token") == F.col("b.token")) & (F.col("a.node") < F.col("b.node"))
            & (F.col("a.group") != F.col("b.group"))
            # A pair that also shares the shingle before this one has been met there.
            & ~F.coalesce(F.col("a.last") == F.col("b.last"), F.lit(False))
            & _can_reach("a.n_shingles", F.col("a.alone"), "b.n_shingles", F.col("b.alone"), percent)
            & _few_differ("a.n_shingles", "a.bitmap", "b.n_shingles", "b.bitmap", percent),
        )
        .select(F.col("a.node").alias("src"), F.col("b.node").alias("dst")).distinct()
    )
    pairs = stored(pairs, "met-pairs")
    # Few documents are left in pairs, and only their prefixes are shuffled.
    met = (
        table.join(_ends(pairs), "node", "left_semi").groupBy("node")
        .agg(F.first("matches").alias("m"), F.first("prefix").alias("p"))
    )
    pairs = stored(
        pairs.join(met.toDF("src", "m", "p"), "src").join(met.toDF("dst", "_m", "_p"), "dst")
        .where(F.size(F.array_intersect("p", "_p")) >= F.least("m", "_m"))
        .select("src", "dst"),
        "open-pairs",
    )
    ends = _ends(pairs)
    more = ends.join(sets, "node", "left_anti")
    sets = sets.join(ends, "node", "left_semi").unionByName(_whole_sets(docs, table, more, size))
    links = near_hubs.unionByName(_similar_pairs(pairs, sets, percent))
    stars = star_forest(links)
    grouped = table.join(stars.select(F.col("a").alias("node"), F.col("b").alias("_s")), "node", "left").select(
        "doc_id", "n_shingles", "node", F.coalesce("_s", "node").alias("group"))
    smallest = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "group", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("group").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def _whole_sets(docs: DataFrame, table: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """(node, shingles) of the wanted nodes, each read from one document id that has this set."""

    @F.pandas_udf("node long, shingles array<bigint>")
    def whole(hashes: pd.Series, nodes: pd.Series) -> pd.DataFrame:
        # It takes the wanted nodes as well, so that it can only run on rows that the join has kept.
        sets = [_shingles(h, size) for h in hashes]
        found = [_node(s) if len(s) else None for s in sets]
        return pd.DataFrame({
            "node": pd.array([n if n in w else None for n, w in zip(found, nodes, strict=True)], "Int64"),
            "shingles": [s.view(np.int64) for s in sets],
        })

    key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63))).alias("_id")
    readers = (
        table.select("node", key).join(wanted, "node", "left_semi")
        .groupBy("node", "_id").agg(F.count("*").alias("rows"))
        .groupBy("node").agg(F.min(F.struct("_id", "rows")).alias("_r"))
        .groupBy("_r._id").agg(F.collect_set("node").alias("_nodes"), (F.max("_r.rows") > 1).alias("repeated"))
    )
    readers = stored(readers, "set-readers")
    repeated = not readers.where("repeated").isEmpty()
    readers = readers.drop("repeated")
    if readers.count() <= BROADCAST_ROWS:  # then the texts need not be shuffled
        readers = F.broadcast(readers)
    sets = (
        docs.select(key, text_or_empty().alias("text")).join(readers, "_id")
        .select(whole(_lowered_hashes(), F.col("_nodes")).alias("_s")).where("_s.node is not null").select("_s.*")
    )
    # Only where rows repeat both id and text is a set read more than once.
    return stored(sets.dropDuplicates(["node"]) if repeated else sets, "shingle-sets")


def drop_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id.

    Exact repeats of a row leave one row.  Other rows that share an id stay or
    go together.
    """
    key = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    stay = (
        group_near_duplicates(docs, size, percent)
        .where(F.col("component_id").eqNullSafe(F.col("doc_id")))
        .select(key.alias("_id")).distinct()
    )
    return (  # packed in one column, the rows may have columns of any name
        docs.select(F.struct("*").alias("_row"), key.alias("_id"), F.xxhash64("text").alias("_text"))
        .join(stay, "_id", "left_semi").dropDuplicates(["_id", "_text"]).select("_row.*")
    )
