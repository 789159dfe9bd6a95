"""A hash tree over a corpus, by which a copy of any document can be checked on its own.

Each document is a leaf.  The leaves of a source, in order of doc_id, are hashed
three at a time into parents, these again, up to one node for the source; the
nodes of the sources are joined in the same way into the root.

Nodes stand in rows numbered from 0, so the siblings of a node lie at fixed
offsets before and after it.  `lag` and `lead` read them, and the row of a run's
first child carries the parent on to the next level, at three times the offset.
Seven levels fit into a block of 2187 neighbouring rows, which one window sorts;
blocks, not sources, are what tasks work on.  The heads of the blocks form a
table 2187 times smaller, which is treated in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogkit.llm.tables import stored

#: The columns that a leaf covers, in the order in which they are hashed.
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 3
BLOCK_LEVELS = 7
BLOCK = ARITY**BLOCK_LEVELS
#: The siblings before and after a node, one entry a level from the leaf up.
PROOF = "array<struct<left:string,right:string>>"


def document_digest(**replaced: Column) -> Column:
    """The leaf of a document: each value as its length in bytes, a colon and itself; null as `-`.

    `replaced` gives other values for columns named in it.
    """
    values = [replaced.get(c, F.col(c)).cast("string") for c in LEAF_COLUMNS]
    parts = [
        F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values
    ]
    return F.sha2(F.concat(*parts), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its siblings on every level."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["left"], node, level["right"]), 256))


def proof_digest(proof: Column) -> Column:
    """One hash over all siblings, level by level and from left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["left"], level["right"])), ""), 256)


def numbered(nodes: DataFrame, order: list[str]) -> tuple[DataFrame, int]:
    """`nodes` with their `place` in their tree and `many`, the nodes of the tree; and the largest `many`.

    Rows are sorted over many tasks; only row counts by task and tree are added
    up to find where each task's share of a tree begins.
    """
    keys = ["tree", *order]
    rows = stored(
        nodes.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_nth", F.monotonically_increasing_id()),
        "manifest-nodes",
    )
    shares = rows.groupBy("tree", "_part").agg(F.count("*").alias("_size"), F.min("_nth").alias("_first"))
    tree = Window.partitionBy("tree")
    shares = stored(
        shares.select(
            "tree", "_part",
            (F.sum("_size").over(tree.orderBy("_part")) - F.col("_size") - F.col("_first")).alias("_shift"),
            F.sum("_size").over(tree).alias("many"),
        ),
        "manifest-shares",
    )
    placed = rows.join(shares, ["tree", "_part"]).withColumn("place", F.col("_nth") + F.col("_shift"))
    return placed.drop("_part", "_nth", "_shift"), shares.agg(F.max("many")).first()[0] or 0


def within_blocks(nodes: DataFrame) -> DataFrame:
    """Adds to (tree, place, many, node): block, `head`, the block's topmost node, and `proof` up to it.

    The head stands in the block's first row only.
    """
    rows = nodes.withColumn("block", F.floor(F.col("place") / BLOCK))
    block = Window.partitionBy("tree", "block").orderBy("place")
    rows = rows.withColumn("_node0", F.col("node"))
    for level in range(BLOCK_LEVELS):
        step = ARITY**level
        node, slot = F.col(f"_node{level}"), F.floor(F.col("place") / step) % ARITY
        at = {k: (F.lead if k > 0 else F.lag)(node, abs(k) * step).over(block) for k in (-2, -1, 1, 2)}
        left = F.concat_ws("", F.when(slot == 2, at[-2]), F.when(slot >= 1, at[-1]))
        right = F.concat_ws("", F.when(slot <= 1, at[1]), F.when(slot == 0, at[2]))
        alone = F.col("many") <= step  # the tree's top is reached
        levels = F.when(alone, F.array()).otherwise(F.array(F.struct(left.alias("left"), right.alias("right"))))
        parent = F.when(alone, node).otherwise(F.sha2(F.concat_ws("", node, at[1], at[2]), 256))
        rows = rows.withColumns({
            f"_own{level}": F.when(node.isNotNull(), levels.cast(PROOF)),
            f"_node{level + 1}": F.when(F.col("place") % (step * ARITY) == 0, parent),
        })
    rows = rows.withColumnRenamed(f"_node{BLOCK_LEVELS}", "head").withColumn("_above", F.array().cast(PROOF))
    for level in reversed(range(BLOCK_LEVELS)):  # hand the upper levels down from each first child
        step = ARITY**level
        slot, above = F.floor(F.col("place") / step) % ARITY, F.col("_above")
        upper = F.when(slot == 0, above)
        for k in (1, 2):
            upper = upper.when(slot == k, F.lag(above, k * step).over(block))
        rows = rows.withColumn("_above", F.concat(F.col(f"_own{level}"), upper))
    spare = [f"_node{level}" for level in range(BLOCK_LEVELS)] + [f"_own{level}" for level in range(BLOCK_LEVELS)]
    return rows.drop(*spare).withColumnRenamed("_above", "proof")


def block_heads(blocks: DataFrame) -> DataFrame:
    """The head of each block as a node of a smaller tree."""
    heads = blocks.where(F.col("head").isNotNull())
    return heads.select("tree", F.col("block").alias("place"), F.ceil(F.col("many") / BLOCK).alias("many"), F.col("head").alias("node"))


def whole_trees(nodes: DataFrame, largest: int) -> DataFrame:
    """For each of (tree, place, many, node) its `proof` up to the tree's `top`."""
    if largest <= 1:
        return nodes.withColumn("proof", F.array().cast(PROOF)).withColumn("top", F.col("node"))
    blocks = within_blocks(nodes)
    heads = stored(block_heads(blocks), "manifest-heads")
    return under(blocks, whole_trees(heads, -(-largest // BLOCK)))


def under(blocks: DataFrame, trees: DataFrame) -> DataFrame:
    """Proofs within blocks carried on by the proofs of the blocks' heads."""
    above = trees.drop("node", "many").withColumnsRenamed({"place": "block", "proof": "_above"})
    joined = blocks.join(above, ["tree", "block"])
    return joined.withColumn("proof", F.concat("proof", "_above")).drop("block", "head", "_above")


def corpus_manifest(docs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: doc_id, leaf, subroot, root, proof, and the `carried` columns of `docs`.

    Runs have three nodes, the last of a level fewer; a run of one is hashed as
    well.  Sources are ordered bytewise, null first.  Rows with equal or null
    doc_id are leaves each, ordered by their hash; a source of one document has
    its leaf as subroot.  No documents give no rows.
    """
    leaves = docs.select(
        # null and '' are different sources
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("tree"),
        "doc_id",
        document_digest().alias("node"),
        F.struct(F.lit(0).alias("_"), *(F.col(c) for c in carried)).alias("_carried"),
    )
    placed, largest = numbered(leaves, ["doc_id", "node"])
    blocks = within_blocks(placed)
    heads = stored(block_heads(blocks), "manifest-heads")
    sources = stored(whole_trees(heads, -(-largest // BLOCK)), "manifest-sources")
    subroots = sources.where("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("_source"), F.col("top").alias("node"))
    placed, many = numbered(subroots, ["_source"])
    roots = whole_trees(placed, many).select(
        F.col("_source").alias("tree"), F.col("top").alias("root"), F.col("proof").alias("_upper")
    )
    trees = sources.join(roots, "tree").withColumn("proof", F.concat("proof", "_upper")).drop("_upper")
    return under(blocks, trees).select(
        "doc_id", F.col("node").alias("leaf"), F.col("top").alias("subroot"), "root", "proof",
        *(F.col(f"_carried.{c}").alias(c) for c in carried),
    )


def check_documents(docs: DataFrame, manifest: DataFrame) -> DataFrame:
    """doc_id and `verified` of each received document: whether it leads to the manifest's root.

    A document that the manifest does not know is not verified.  Where several
    of its rows share the doc_id, one of them has to fit.
    """
    received = docs.select(
        F.monotonically_increasing_id().alias("_row"), "doc_id",
        document_digest().alias("_leaf"),
    )
    known = manifest.select("doc_id", "root", "proof")
    fits = F.coalesce(folded_root(F.col("_leaf"), F.col("proof")) == F.col("root"), F.lit(False))
    checked = received.join(known, received["doc_id"].eqNullSafe(known["doc_id"]), "left")
    return checked.groupBy("_row", received["doc_id"]).agg(F.max(fits).alias("verified")).drop("_row")
