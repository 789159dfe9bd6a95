"""Document fingerprints from bucket quartiles.

Byte triplets of a text, taken at fixed distances, are hashed to buckets and
counted.  Each bucket is then described by the quartile of the counts it falls
in: two bits that small edits rarely change.  The length is encoded beside
them on a logarithmic scale.  Two fingerprints are compared by the sum of their
quartile differences, bounded to a likeness between 0 and 1.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogkit.llm.tables import text_or_empty

BUCKETS = 256

#: Distances from the first byte of a triplet to the others.  Wide triplets span words,
#: so that they tell documents of one language apart.
SECOND, THIRD = 5, 11


def fingerprint(text: str) -> str:
    """128 hexadecimal digits of bucket quartiles and two of the length."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    n = len(raw)
    padded = np.concatenate([raw, np.zeros(max(0, THIRD + 1 - n), np.uint32)])
    last = len(padded) - THIRD
    mixed = (
        padded[:last] * np.uint32(2654435761)
        + padded[SECOND : last + SECOND] * np.uint32(2246822507)
        + padded[THIRD:] * np.uint32(3266489909)
    )
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(739982445)
    mixed ^= mixed >> np.uint32(13)
    counts = np.bincount(mixed % BUCKETS, minlength=BUCKETS)
    ordered = np.sort(counts)
    levels = sum((counts > ordered[BUCKETS * q // 4]).astype(np.uint8) for q in (1, 2, 3))
    quads = levels.reshape(-1, 4)
    packed = (quads << np.array([6, 4, 2, 0], np.uint8)).sum(1).astype(np.uint8)
    return packed.tobytes().hex() + f"{min(255, int(12 * np.log2(n + 1))):02x}"


def likeness(a: str, b: str) -> float:
    """1 for equal fingerprints, falling to 0 where unrelated texts lie."""
    x, y = np.frombuffer(bytes.fromhex(a + b), np.uint8).reshape(2, -1).astype(np.int16)
    apart = sum(np.abs((x[:-1] >> s & 3) - (y[:-1] >> s & 3)).sum() for s in (0, 2, 4, 6))
    longer = max(0, abs(int(x[-1]) - int(y[-1])) - 2)
    return max(0.0, 1.0 - (apart + 2 * longer) / BUCKETS)


def _with_next(docs: DataFrame, ranges: int) -> tuple[DataFrame, Window]:
    """Each document in its range of ids, with `halo` copies of the one that follows the range.

    Only ids and one text per range cross range borders, so no task orders the
    whole table.
    """
    ids = docs.select("doc_id")
    borders = ids.agg(
        F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 10000).alias("b")
    ).first()["b"] or []
    borders = sorted(set(borders))
    inside = F.coalesce(
        F.size(F.filter(F.lit(borders) if borders else F.array().cast("array<bigint>"), lambda b: b <= F.col("doc_id"))),
        F.lit(0),
    )
    inside = F.when(F.col("doc_id").isNull(), 0).otherwise(inside)
    firsts = sorted(
        (r["part"], r["id"])
        for r in ids.groupBy(inside.alias("part"))
        .agg(F.min(F.struct(F.col("doc_id").isNotNull().alias("k"), "doc_id")).alias("m"))
        .select("part", F.col("m.doc_id").alias("id"))
        .collect()
    )
    follows = [(part, firsts[(i + 1) % len(firsts)][1]) for i, (part, _) in enumerate(firsts)]
    halo = docs.sparkSession.createDataFrame(follows, "part int, next_id long")
    rows = docs.select("doc_id", "text", inside.alias("part"), F.lit(False).alias("halo")).unionByName(
        docs.join(F.broadcast(halo), F.col("doc_id").eqNullSafe(F.col("next_id"))).select(
            "doc_id", "text", "part", F.lit(True).alias("halo")
        )
    )
    return rows, Window.partitionBy("part").orderBy("halo", "doc_id", "order")


def compare_with_edited(docs: DataFrame, ranges: int | None = None) -> DataFrame:
    """Fingerprints of every document and of an edited version of it, and how alike they are.

    The edited version has the last quarter of the text replaced by the start
    of the next document in order of doc_id (after the last comes the first).
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next, the likeness to the next document.  A null text
    counts as empty.  Null ids come first; rows that share an id follow each
    other in the order of a hash of their texts.  `ranges` is the number of id
    ranges worked on side by side, by default the session's shuffle partitions.
    """
    spark = docs.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows, ordered = _with_next(docs.select("doc_id", text_or_empty().alias("text")), ranges)
    rows = rows.withColumn("order", F.xxhash64("text"))

    @F.pandas_udf("string")
    def digest(texts: pd.Series) -> pd.Series:
        return texts.map(fingerprint)

    @F.pandas_udf("double")
    def alike(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness(x, y) for x, y in zip(a, b, strict=True)], dtype=float)

    following = F.coalesce(F.lead("text").over(ordered), F.lit(""))
    count = F.char_length("text")
    edited = rows.withColumn("following", following).select(
        "doc_id", "part", "halo", "order", "text", count.cast("long").alias("n_chars"),
        F.concat(
            F.substring("text", F.lit(1), count - F.floor(count / 4).cast("int")),
            F.substring("following", F.lit(1), F.floor(count / 4).cast("int")),
        ).alias("edited"),
    )
    digests = edited.select(
        "doc_id", "part", "halo", "order", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        digest("text").alias("fingerprint"), digest("edited").alias("edited_fingerprint"),
    )
    return (
        digests.withColumn("following", F.lead("fingerprint").over(ordered))
        .where(~F.col("halo"))
        .select(
            "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
            alike("fingerprint", "edited_fingerprint").alias("near_edited"),
            alike("fingerprint", "following").alias("near_next"),
        )
    )
