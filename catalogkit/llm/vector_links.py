"""Near-duplicate vectors by hierarchical navigable small-world graphs.

Equal vectors count as one with a number of copies.  The distinct ones are
dealt over shards.  Each shard builds its own graph in layers: every sixteenth
vector is also in the layer above, whose links are long.  A search descends
from the top and keeps a beam of the best vectors met at the bottom; vectors to
which no links lead are compared one by one.  Every vector is searched for in
every shard.  A beam whose worst entry is still similar enough may have missed
others and is doubled; beside that, a part of the searches is audited against
all vectors of the shard, and all beams are doubled until the audit finds the
wanted share.  Searches that would need a beam almost as wide as the shard are
replaced by a comparison with all of it.  Links are verified in double
precision, and their components are joined.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogkit.llm.tables import stored
from catalogkit.operators.graph import star_forest

LINKS = 12  # of a new vector; later ones may add as many again
STEP = 16  # size of a layer against the one above
AUDITED = 64  # searches of a block that are held against all vectors of the shard
WIDEST = 8  # a beam of more than one in so many vectors costs more than comparing all
PARTS = 64  # over which the copies of one vector are dealt
SHARDS = 6  # at least, for small tables to use several cores
SHARD_VALUES = 3_200_000  # components in a shard, about: 50,000 vectors of 64
SEARCHES = 24  # tasks at least, for small tables to use several cores
BLOCKS = 16  # of queries at most that share one copy of a shard's graph


def _spread_links(vectors: np.ndarray, of: np.ndarray, found: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """For each row, up to `most` of the found vectors, leaving out those closer to one already taken.

    Rows of `found` are sorted by falling score; -1 marks no vector.  Places
    that stay free go to the best of those left out.
    """
    rows, width = found.shape
    between = np.einsum("rad,rbd->rab", vectors[found], vectors[found])
    taken = np.zeros((rows, width), bool)
    for c in range(width):
        hidden = (taken & (between[:, c] > scores[:, c, None])).any(1)
        taken[:, c] = ~hidden & (found[:, c] >= 0) & (found[:, c] != of) & (taken.sum(1) < most)
    valid = (found >= 0) & (found != of[:, None])
    rank = np.argsort(np.where(taken, 0, np.where(valid, 1, 2)), axis=1, kind="stable")[:, :most]
    picked = np.take_along_axis(np.where(valid, found, -1), rank, 1)
    return np.pad(picked, ((0, 0), (0, most - picked.shape[1])), constant_values=-1)


def search_layer(
    vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int, expand: int = 4
) -> tuple[np.ndarray, np.ndarray]:
    """The best `beam` vectors that each query meets from its entries, and their scores, best first."""
    many, size = len(queries), len(links)
    rows = np.arange(many)[:, None]
    seen = np.zeros((many, size + 1), bool)
    seen[:, size] = True
    seen[rows, entry] = True
    ids = np.full((many, beam), -1)
    scores = np.full((many, beam), -2.0, np.float32)
    ids[:, : entry.shape[1]] = entry[:, :beam]
    scores[:, : entry.shape[1]] = np.einsum("qd,qkd->qk", queries, vectors[entry])[:, :beam]
    ready = ids >= 0
    active = np.arange(many)
    while len(active):
        open_scores = np.where(ready[active], scores[active], -3.0)
        best = np.argpartition(-open_scores, min(expand, beam) - 1, axis=1)[:, :expand]
        useful = np.take_along_axis(open_scores, best, 1) > -3.0
        nodes = np.where(useful, np.take_along_axis(ids[active], best, 1), -1)
        ready[active[:, None], best] = False
        near = np.where(nodes[:, :, None] >= 0, links[nodes], -1).reshape(len(active), -1)
        near = np.where(near < 0, size, near)
        near.sort(axis=1)
        fresh = ~seen[active[:, None], near]
        fresh[:, 1:] &= near[:, 1:] != near[:, :-1]
        seen[active[:, None], near] = True
        near = np.where(fresh, near, -1)
        gained = np.where(fresh, np.einsum("qd,qkd->qk", queries[active], vectors[near]), -2.0).astype(np.float32)
        all_ids = np.hstack([ids[active], near])
        all_scores = np.hstack([scores[active], gained])
        all_ready = np.hstack([ready[active], fresh])
        order = np.argsort(-all_scores, axis=1, kind="stable")[:, :beam]
        ids[active] = np.take_along_axis(all_ids, order, 1)
        scores[active] = np.take_along_axis(all_scores, order, 1)
        ready[active] = np.take_along_axis(all_ready, order, 1)
        active = active[ready[active].any(1)]
    return ids, scores


class SmallWorld:
    """A layered graph over the rows of `vectors`, which are of length 1 and in random order."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None):
        self.vectors = vectors
        self.layers = layers if layers is not None else self._build()

    def _build(self) -> list[np.ndarray]:
        sizes = [len(self.vectors)]
        while sizes[0] > 4 * STEP:
            sizes.insert(0, sizes[0] // STEP)
        layers: list[np.ndarray] = []
        for size in sizes:
            links = np.full((size, 2 * LINKS), -1, np.int32)
            done = len(layers[-1]) if layers else min(size, 2 * LINKS + 1)
            if layers:
                links[:done] = layers[-1]
            else:
                for i in range(done):
                    links[i, : done - 1] = [j for j in range(done) if j != i][: 2 * LINKS]
            while done < size:
                upto = min(size, done + max(16, min(512, done)))
                self._insert(links, layers, done, upto)
                done = upto
            layers.append(links)
        return layers

    def _insert(self, links: np.ndarray, above: list[np.ndarray], start: int, upto: int) -> None:
        new = np.arange(start, upto)
        entry = self._descend(self.vectors[new], above)
        found, scores = search_layer(self.vectors, links, self.vectors[new], entry, 32)
        among = self.vectors[new] @ self.vectors[new].T  # those of one batch can be neighbours too
        order = np.argsort(-among, axis=1)[:, :9]
        found = np.hstack([found, new[order]])
        scores = np.hstack([scores, np.take_along_axis(among, order, 1)])
        best = np.argsort(-scores, axis=1, kind="stable")
        found, scores = np.take_along_axis(found, best, 1), np.take_along_axis(scores, best, 1)
        links[new, :LINKS] = _spread_links(self.vectors, new, found, scores, LINKS)
        back = pd.DataFrame({"to": links[new, :LINKS].ravel(), "new": np.repeat(new, LINKS)})
        back = back[back["to"] >= 0]
        back["k"] = back.groupby("to").cumcount()
        back = back[back["k"] < 40]
        targets, row = np.unique(back["to"], return_inverse=True)
        extra = np.full((len(targets), int(back["k"].max()) + 1 if len(back) else 1), -1)
        extra[row, back["k"]] = back["new"]
        for at in range(0, len(targets), 512):
            some = targets[at : at + 512]
            near = np.hstack([links[some], extra[at : at + 512]])
            near.sort(axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            scores = np.where(near >= 0, np.einsum("td,tkd->tk", self.vectors[some], self.vectors[near]), -2.0)
            best = np.argsort(-scores, axis=1, kind="stable")
            links[some] = _spread_links(
                self.vectors, some, np.take_along_axis(near, best, 1), np.take_along_axis(scores, best, 1), 2 * LINKS
            )

    def _descend(self, queries: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
        entry = np.zeros((len(queries), 1), int)
        for links in layers:
            entry = search_layer(self.vectors, links, queries, entry[:, :1], 8)[0][:, :1]
        return entry

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        entry = self._descend(queries, self.layers[:-1])
        return search_layer(self.vectors, self.layers[-1], queries, entry, min(beam, len(self.vectors)))

    def unreached(self) -> np.ndarray:
        """The vectors to which no path of links leads; in a crowd of almost equal ones there are many."""
        links = self.layers[-1]
        met = np.zeros(len(links), bool)
        reached = np.arange(min(1, len(links)))
        while len(reached):
            met[reached] = True
            near = np.unique(links[reached])
            near = near[near >= 0]
            reached = near[~met[near]]
        return np.flatnonzero(~met)

    def within(self, queries: np.ndarray, least: float, recall: float) -> Iterator[tuple[int, np.ndarray]]:
        """For each query, the vectors found with at least this score.

        Beams widen until audits pass; what is still open when they reach their
        widest is compared with every vector.
        """
        beam, size = 32, len(self.vectors)
        audited = np.unique(np.linspace(0, len(queries) - 1, AUDITED).astype(int))
        truth = (queries[audited] @ self.vectors.T >= least).sum(1)
        apart = self.unreached()
        found: list[np.ndarray] = [np.zeros(0, int)] * len(queries)
        left = np.arange(len(queries))
        while len(left) and beam * WIDEST <= size:
            again = []
            for at in range(0, len(left), 256):
                some = left[at : at + 256]
                ids, scores = self.search(queries[some], beam)
                beside = queries[some] @ self.vectors[apart].T >= least
                for q, i, s, b in zip(some, ids, scores, beside, strict=True):
                    found[q] = np.union1d(i[(s >= least) & (i >= 0)], apart[b])
                again.append(some[scores[:, -1] >= least])
            left = np.concatenate(again)
            beam *= 2
            if not len(left) and sum(len(found[q]) for q in audited) < recall * truth.sum():
                left = np.arange(len(queries))
        for at in range(0, len(left), 256):
            some = left[at : at + 256]
            for q, near in zip(some, queries[some] @ self.vectors.T >= least, strict=True):
                found[q] = np.flatnonzero(near)
        yield from enumerate(found)


def _forest(pairs: np.ndarray) -> np.ndarray:
    """Of these pairs, enough to connect what they connect."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    kept = []
    for a, b in pairs.tolist():
        x, y = root(a), root(b)
        if x != y:
            parent[max(x, y)] = min(x, y)
            kept.append((a, b))
    return np.array(kept, np.int64).reshape(-1, 2)


def link_vectors(
    vectors: DataFrame, least: float = 0.9, recall: float = 0.98, shards: int | None = None, block: int = 4096
) -> DataFrame:
    """Link vectors with a cosine similarity of `least` or more.

    `vectors` holds (vec_id, embedding), all of one width.  Vectors that are
    null, zero or hold null or non-finite components link with nothing, and so
    do rows without an id.  Returns vec_id, n_links, component_id and kept, one
    row per input row; rows that share an id count as one vector, the first in
    order of their components.  A shard must fit in a task's memory; unless
    `shards` is given, their number grows with the table and its width, so that
    each holds about SHARD_VALUES components at most.
    """
    usable = F.col("vec_id").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    ) & F.exists("embedding", lambda x: x != 0)
    rows = stored(
        vectors.where(F.coalesce(usable, F.lit(False)))
        .groupBy("vec_id").agg(F.min("embedding").cast("array<double>").alias("v")),
        "vectors",
    )
    part = F.pmod(F.xxhash64("vec_id"), F.lit(PARTS))
    distinct = stored(
        rows.groupBy("v").agg(
            F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.collect_set(part).alias("parts")
        ),
        "distinct-vectors",
    )
    size, width = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("v")), F.lit(0))).first()
    blocks = max(1, -(-size // block))
    shards = shards or max(SHARDS, -(-size * width // SHARD_VALUES))
    mixed = F.xxhash64("vec_id")

    def normal(frame: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        frame = frame.sort_values("vec_id").sample(frac=1, random_state=1)
        raw = np.array(frame["v"].tolist(), np.float64)
        raw /= np.abs(raw).max(1, keepdims=True)
        unit = raw / np.linalg.norm(raw, axis=1, keepdims=True)
        return frame["vec_id"].to_numpy(np.int64), frame["copies"].to_numpy(np.int64), unit

    def graph(frame: pd.DataFrame) -> pd.DataFrame:
        ids, copies, exact = normal(frame)
        layers = SmallWorld(exact.astype(np.float32)).layers
        return pd.DataFrame({
            "shard": [int(frame["shard"].iloc[0])], "ids": [ids.tobytes()], "copies": [copies.tobytes()],
            "exact": [exact.tobytes()], "layers": [[x.tobytes() for x in layers]],
        })

    def packed(frame: pd.DataFrame) -> pd.DataFrame:
        ids, _, exact = normal(frame)
        return pd.DataFrame({"block": [int(frame["block"].iloc[0])], "q_ids": [ids.tobytes()], "q": [exact.tobytes()]})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                if row.block < 0:  # a graph comes ahead of the queries that are searched for in it
                    ids, copies = np.frombuffer(row.ids, np.int64), np.frombuffer(row.copies, np.int64)
                    exact = np.frombuffer(row.exact).reshape(len(ids), -1)
                    layers = [np.frombuffer(x, np.int32).reshape(-1, 2 * LINKS) for x in row.layers]
                    world = SmallWorld(exact.astype(np.float32), layers)
                    continue
                q_ids = np.frombuffer(row.q_ids, np.int64)
                queries = np.frombuffer(row.q).reshape(len(q_ids), -1)
                counts, forest = np.zeros(len(q_ids), np.int64), np.zeros((0, 2), np.int64)
                pairs = []
                for q, near in world.within(queries.astype(np.float32), least - 1e-5, recall):
                    near = near[(exact[near] @ queries[q] >= least) & (ids[near] != q_ids[q])]
                    counts[q] = copies[near].sum()
                    pairs.append(np.stack([np.full(len(near), q_ids[q]), ids[near]], 1))
                    if q % 256 == 255:
                        forest, pairs = _forest(np.concatenate([forest, *pairs])), []
                forest = _forest(np.concatenate([forest, *pairs]))
                some = counts > 0
                yield pd.DataFrame({
                    "src": np.concatenate([q_ids[some], forest[:, 0]]),
                    "dst": np.concatenate([q_ids[some], forest[:, 1]]),
                    "n": np.concatenate([counts[some], np.zeros(len(forest), np.int64)]),
                })

    graphs = distinct.drop("parts").withColumn("shard", F.pmod(mixed, F.lit(shards)).cast("int")).groupBy("shard").applyInPandas(
        graph, "shard int, ids binary, copies binary, exact binary, layers array<binary>"
    )
    queries = (
        distinct.drop("parts").withColumn("block", F.pmod(F.shiftright(mixed, 20), F.lit(blocks)).cast("int"))
        .groupBy("block").applyInPandas(packed, "block int, q_ids binary, q binary")
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    )
    # A graph is sent once for many blocks of queries, not once for each.
    groups = min(blocks, max(-(-SEARCHES // shards), -(-blocks // BLOCKS)))
    worlds = stored(graphs, "graphs").select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), F.lit(-1).alias("block")
    )
    searches = worlds.unionByName(
        queries.withColumn("group", F.pmod("block", F.lit(groups))), allowMissingColumns=True
    )
    met = stored(
        searches.repartition(4 * shards * groups, "shard", "group").sortWithinPartitions("shard", "group", "block")
        .mapInPandas(search, "src long, dst long, n long"),
        "vector-links",
    )
    counts = met.where("n > 0").groupBy(F.col("src").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    stars = star_forest(met.where("n = 0").select("src", "dst")).select(F.col("a").alias("vec_id"), "b")
    groups = distinct.join(counts, "vec_id", "left").join(stars, "vec_id", "left").select(
        "v",
        F.explode("parts").alias("part"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("b", "vec_id").alias("component_id"),
    )
    linked = rows.withColumn("part", part).join(groups, ["v", "part"]).drop("v", "part")
    component = F.coalesce("component_id", "vec_id")
    return vectors.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
