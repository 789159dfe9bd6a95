"""The similar-product graph: links, degrees, reach, components, rank and distances.

Nodes are product_catalog products, named by asin.  A *link* is one element of
a product's similar_asins; an *edge* is a distinct (source, target) pair where
the target is another catalog product (dangling links and self-links dropped).

Everything is expressed as joins and aggregations on edge tables.  Iterative
algorithms (components, rank, distances) run one Spark job per round and cut
their lineage with `checkpoint()` into the session's checkpoint folder, so a
lost executor recomputes at most a few rounds.  One product is linked by a
large share of all others; the joins on a target therefore rely on adaptive
execution's skew-join splitting rather than on broadcasting either side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogkit.sources.tables import work_root

DAMPING = 0.85
#: Products whose edges are kept in one partition.
PART = 50_000


def link_rows(products: DataFrame) -> DataFrame:
    """source_asin, source_id, position (1-based), target_asin: one row per similar_asins element."""
    return products.select(
        F.col("asin").alias("source_asin"),
        F.col("product_id").alias("source_id"),
        F.posexplode("similar_asins").alias("pos", "target_asin"),
    ).select(
        "source_asin", "source_id", (F.col("pos") + 1).cast("int").alias("position"), "target_asin"
    )


def similar_edges(products: DataFrame) -> DataFrame:
    """Every link with its target resolved to a catalog product_id, null when dangling."""
    targets = products.select(
        F.col("asin").alias("target_asin"), F.col("product_id").alias("target_product_id")
    )
    return link_rows(products).join(targets, "target_asin", "left").select(
        "source_asin", "position", "target_asin", "target_product_id"
    )


def dangling_similar_links(products: DataFrame) -> DataFrame:
    """Link targets naming no catalog product: how many links and distinct sources name each."""
    known = products.select(F.col("asin").alias("target_asin"))
    return (
        link_rows(products)
        .join(known, "target_asin", "left_anti")
        .groupBy("target_asin")
        .agg(F.count("*").alias("links"), F.countDistinct("source_id").alias("sources"))
    )


def graph_edges(products: DataFrame) -> DataFrame:
    """src, dst: distinct directed edges between two different catalog products.

    Repeats are removed inside each row's array before the join; as asins are
    unique, the join then yields each (src, dst) pair once without a second
    aggregation.
    """
    links = products.select(
        F.col("asin").alias("src"), F.explode(F.array_distinct("similar_asins")).alias("dst")
    ).where(F.col("src") != F.col("dst"))
    return links.join(products.select(F.col("asin").alias("dst")), "dst", "left_semi").select(
        "src", "dst"
    )


def in_degree_top(products: DataFrame, n: int = 100) -> DataFrame:
    """The n products with the most distinct linking sources, ties by asin; rank from 1."""
    degrees = graph_edges(products).groupBy(F.col("dst").alias("asin")).agg(
        F.count("*").alias("in_degree")
    )
    top = degrees.orderBy(F.desc("in_degree"), F.asc("asin")).limit(n)
    w = Window.orderBy(F.desc("in_degree"), F.asc("asin"))
    return (
        top.join(products.select("asin", "title"), "asin")
        .select(F.row_number().over(w).cast("int").alias("rank"), "asin", "title", "in_degree")
    )


def mutual_similar_pairs(products: DataFrame) -> DataFrame:
    """Unordered pairs of products that link to each other; asin_a < asin_b."""
    e = graph_edges(products)
    forward = e.where(F.col("src") < F.col("dst")).select(
        F.col("src").alias("asin_a"), F.col("dst").alias("asin_b")
    )
    backward = e.where(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("asin_a"), F.col("src").alias("asin_b")
    )
    return forward.join(backward, ["asin_a", "asin_b"], "left_semi")


def two_hop_reach(products: DataFrame) -> DataFrame:
    """asin, reach1, reach2: distinct products within one and within two directed hops."""
    e = graph_edges(products)
    second = (
        e.alias("a")
        .join(e.alias("b"), F.col("a.dst") == F.col("b.src"))
        .select(F.col("a.src").alias("src"), F.col("b.dst").alias("dst"))
    )
    within_two = (
        e.unionByName(second)
        .where(F.col("src") != F.col("dst"))
        .groupBy("src")
        .agg(F.countDistinct("dst").alias("reach2"))
    )
    one = e.groupBy("src").agg(F.count("*").alias("reach1"))
    return (
        products.select(F.col("asin").alias("src"))
        .join(one, "src", "left")
        .join(within_two, "src", "left")
        .select(
            F.col("src").alias("asin"),
            F.coalesce("reach1", F.lit(0)).cast("long").alias("reach1"),
            F.coalesce("reach2", F.lit(0)).cast("long").alias("reach2"),
        )
    )


def _cut(df: DataFrame) -> DataFrame:
    """Materialise `df` in the checkpoint folder, cutting its lineage."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _large_star(e: DataFrame) -> DataFrame:
    """Each node's larger neighbours are re-linked to the smallest node of its closed neighbourhood."""
    both = e.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        both.where(F.col("v") > F.col("u"))
        .join(smallest, "u")
        .select(F.col("v").alias("a"), F.col("m").alias("b"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are linked to the smallest of them."""
    smallest = e.groupBy(F.col("a").alias("u")).agg(F.min("b").alias("m"))
    leaves = (
        e.join(smallest, e["a"] == smallest["u"])
        .select(F.col("b").alias("a"), F.col("m").alias("b"))
        .where(F.col("a") != F.col("b"))
    )
    return leaves.unionByName(smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """True when every edge points from a leaf to a centre with no edge of its own.

    Both ways of failing are checked in one job: a centre that is itself a leaf,
    or a leaf with two edges.
    """
    centres_with_parent = (
        e.select(F.col("b").alias("a")).distinct().join(e, "a", "left_semi").select("a")
    )
    forked_leaves = e.groupBy("a").count().where(F.col("count") > 1).select("a")
    return centres_with_parent.unionByName(forked_leaves).isEmpty()


def star_forest(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """(a, b): each node a that is not the smallest of its component, with the smallest, b.

    `edges` holds (src, dst) of one sortable type, in either direction.
    Alternates large-star and small-star rounds (Kiveris et al., 2014) on edges
    stored as (a, b) with b < a, until the edges form stars around each
    component's smallest node.  Each round is a few joins and aggregations; no
    component is ever gathered in one place.
    """
    e = _cut(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b"))
        .distinct()
    )
    for _ in range(max_rounds):
        if _is_star_forest(e):
            return e
        e = _cut(_small_star(_large_star(e)))
    raise RuntimeError("connected components did not converge")


def connected_components(products: DataFrame, max_rounds: int = 200) -> DataFrame:
    """asin, component (smallest asin connected to it), size, links taken in both directions."""
    e = star_forest(graph_edges(products), max_rounds)
    labels = (
        products.select("asin")
        .join(e.select(F.col("a").alias("asin"), F.col("b").alias("component")), "asin", "left")
        .select("asin", F.coalesce("component", "asin").alias("component"))
    )
    sizes = labels.groupBy("component").agg(F.count("*").alias("size"))
    return labels.join(sizes, "component").select("asin", "component", "size")


def pagerank(
    products: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-8,
    max_rounds: int = 500,
) -> DataFrame:
    """asin, rank: the stationary link-following rank, teleport uniform, dangling mass spread evenly.

    Power iteration: each round joins the ranks to the edges, sums the shares
    per target and adds the teleport and dangling terms, which are one scalar
    per round.  Rounds stop when no rank changes by more than `tolerance`
    relative to itself; it is an error if that takes more than `max_rounds`.
    """
    spark = products.sparkSession
    nodes = products.select("asin")
    e = graph_edges(products)
    outdeg = e.groupBy(F.col("src").alias("asin")).agg(F.count("*").alias("outdeg"))
    state = _cut(
        nodes.join(outdeg, "asin", "left").select(
            "asin", F.coalesce("outdeg", F.lit(0)).cast("long").alias("outdeg")
        )
    )
    n = state.count()
    if n == 0:
        return spark.createDataFrame([], "asin string, rank double")
    weighted = _cut(
        e.join(state.select(F.col("asin").alias("src"), "outdeg"), "src").select(
            "src", "dst", (F.lit(1.0) / F.col("outdeg")).alias("w")
        )
    )
    ranks = _cut(state.withColumn("rank", F.lit(1.0 / n)))
    dangling = ranks.where(F.col("outdeg") == 0).agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_rounds):
        base = (1.0 - damping) / n + damping * dangling / n
        shares = (
            weighted.join(ranks.select(F.col("asin").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("asin"))
            .agg(F.sum(F.col("rank") * F.col("w")).alias("inflow"))
        )
        new = ranks.join(shares, "asin", "left").select(
            "asin",
            "outdeg",
            (F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("prev"),
        )
        ranks = _cut(new)
        # One pass over the materialised round: its largest relative change and its dangling mass.
        change, dangling = ranks.agg(
            F.max(F.abs(F.col("rank") - F.col("prev")) / F.col("rank")),
            F.sum(F.when(F.col("outdeg") == 0, F.col("rank"))),
        ).first()
        dangling = dangling or 0.0
        ranks = ranks.drop("prev")
        if change is not None and change <= tolerance:
            return ranks.select("asin", "rank")
    raise RuntimeError("page rank did not converge")


class _Placed:
    """Tables about products, cached in equal partitions by asin, so that joining two of them shuffles neither."""

    def __init__(self, products: DataFrame):
        most = int(products.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self.parts = max(1, min(most, -(-products.count() // PART)))
        self.kept: list[DataFrame] = []

    def dealt(self, rows: DataFrame) -> DataFrame:
        return rows.repartition(self.parts, "asin")

    def keep(self, rows: DataFrame) -> DataFrame:
        self.kept.append(rows.persist())
        return rows

    def close(self) -> None:
        for rows in self.kept:
            rows.unpersist()
        self.kept.clear()


def hop_distances(products: DataFrame, source: str, max_rounds: int | None = None) -> DataFrame:
    """asin, distance: least number of directed hops from `source` to each product it reaches.

    Breadth-first: each round follows the edges of the newest frontier and drops
    products already reached.  The edges stay where they are: a round shuffles
    only products.  A source that is not a catalog product gives no rows.
    """
    placed = _Placed(products)
    edges = placed.dealt(graph_edges(products).withColumnRenamed("src", "asin"))
    targets = placed.keep(edges.groupBy("asin").agg(F.collect_list("dst").alias("targets")))
    found = [
        _cut(products.where(F.col("asin") == F.lit(source)).select("asin", F.lit(0).cast("int").alias("distance")))
    ]
    frontier = reached = placed.keep(placed.dealt(found[0]))
    # Counting fills the cache, which tells the join where the frontier lies.
    while frontier.count() and (max_rounds is None or len(found) <= max_rounds):
        linked = frontier.join(targets, "asin").select(F.explode("targets").alias("asin"))
        found.append(_cut(
            placed.dealt(linked).distinct()
            .join(reached, "asin", "left_anti")
            .select("asin", F.lit(len(found)).cast("int").alias("distance"))
        ))
        frontier = placed.keep(placed.dealt(found[-1]))
        reached = reached.unionByName(frontier)
    placed.close()
    return reduce(DataFrame.unionByName, found)
