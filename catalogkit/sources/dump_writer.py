"""Render the canonical catalog as raw dump text, the layout `sources.dump` parses.

Each product becomes one block; blocks are grouped into files of a bounded
number of products, each file starting with the two header lines.  The
category list is cut back into root-to-leaf paths at every node whose id
begins some product's categories.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogkit.functions.ratings import format_half_star
from catalogkit.functions.timeutil import unpadded_date

PRODUCTS_PER_FILE = 3000
# Above this many distinct roots the root ids are joined rather than inlined.
MAX_INLINE_ROOTS = 10_000


def _text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def _right(c: Column, width: int) -> Column:
    """`c` as text right-aligned to `width`, never cut."""
    t = _text(c)
    return F.when(F.length(t) >= width, t).otherwise(F.lpad(t, width, " "))


def root_ids(products: DataFrame) -> DataFrame:
    """Distinct ids that begin some product's category list."""
    return (
        products.select(F.try_element_at("categories", F.lit(1))["category_id"].alias("root_id"))
        .where(F.col("root_id").isNotNull())
        .distinct()
    )


def _with_root_flags(products: DataFrame) -> DataFrame:
    """products plus `flags`: per category node, whether its id is a root id."""
    roots = root_ids(products)
    n = roots.count()
    if n <= MAX_INLINE_ROOTS:
        ids = [r.root_id for r in roots.collect()]
        literal = F.array(*[F.lit(i).cast("bigint") for i in ids]) if ids else F.array().cast(
            "array<bigint>"
        )
        return products.withColumn(
            "flags",
            F.transform("categories", lambda c: F.array_contains(literal, c["category_id"])),
        )
    nodes = products.select("product_id", F.posexplode("categories").alias("pos", "c"))
    flagged = nodes.join(
        roots, nodes["c.category_id"] == roots["root_id"], "left"
    ).select("product_id", "pos", F.col("root_id").isNotNull().alias("is_root"))
    per_product = flagged.groupBy("product_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("pos", "is_root"))), lambda s: s["is_root"]
        ).alias("flags")
    )
    return products.join(per_product, "product_id", "left").withColumn(
        "flags", F.coalesce("flags", F.array().cast("array<boolean>"))
    )


def _path_lines(categories: Column, flags: Column) -> Column:
    """One `   |name[id]|...` line per path; a path starts at the first node and at each root."""
    nodes = F.transform(
        categories,
        lambda c, i: F.concat(
            F.when((i > 0) & F.element_at(flags, i + 1), F.lit("\u0000")).otherwise(F.lit("")),
            F.lit("|"),
            _text(c["category_name"]),
            F.lit("["),
            _text(c["category_id"]),
            F.lit("]"),
        ),
    )
    joined = F.array_join(nodes, "")
    return F.when(F.size(categories) == 0, F.array().cast("array<string>")).otherwise(
        F.transform(F.split(joined, "\u0000"), lambda p: F.concat(F.lit("   "), p))
    )


def render_blocks(products: DataFrame) -> DataFrame:
    """product_id, block: each product's dump block, lines joined by LF."""
    flagged = _with_root_flags(products)
    paths = _path_lines(F.col("categories"), F.col("flags"))
    similar = F.concat(
        F.lit("  similar: "),
        F.size("similar_asins").cast("string"),
        F.array_join(F.transform("similar_asins", lambda a: F.concat(F.lit("  "), _text(a))), ""),
    )
    s = F.col("reviews_summary")
    summary = F.concat(
        F.lit("  reviews: total: "),
        _text(s["total"]),
        F.lit("  downloaded: "),
        _text(s["downloaded"]),
        F.lit("  avg rating: "),
        F.coalesce(format_half_star(s["avg_rating"]), F.lit("")),
    )
    review_lines = F.transform(
        "reviews",
        lambda r: F.concat(
            F.lit("    "),
            F.coalesce(unpadded_date(r["review_date"]), F.lit("")),
            F.lit("  cutomer: "),
            _right(r["customer_id"], 14),
            F.lit("  rating: "),
            _text(r["rating"]),
            F.lit("  votes: "),
            _right(r["votes"], 3),
            F.lit("  helpful: "),
            _right(r["helpful"], 3),
        ),
    )
    head = [
        F.concat(F.lit("Id:   "), _text(F.col("product_id"))),
        F.concat(F.lit("ASIN: "), _text(F.col("asin"))),
    ]
    gone = (
        F.col("title").isNull()
        & F.col("product_group").isNull()
        & F.col("salesrank").isNull()
        & (F.size("similar_asins") == 0)
        & (F.size("categories") == 0)
        & (F.size("reviews") == 0)
    )
    live = F.concat(
        F.array(
            *head,
            F.concat(F.lit("  title: "), _text(F.col("title"))),
            F.concat(F.lit("  group: "), _text(F.col("product_group"))),
            F.concat(F.lit("  salesrank: "), _text(F.col("salesrank"))),
            similar,
            F.concat(F.lit("  categories: "), F.size(paths).cast("string")),
        ),
        paths,
        F.array(summary),
        review_lines,
    )
    lines = F.when(gone, F.array(*head, F.lit("  discontinued product"))).otherwise(live)
    return flagged.select("product_id", F.array_join(lines, "\n").alias("block"))


def dump_files(blocks: DataFrame, products_per_file: int = PRODUCTS_PER_FILE) -> DataFrame:
    """file_id, file_name, body: blocks grouped into files of about `products_per_file`.

    A block goes to file pmod(xxhash64(product_id), n), so a file's size is
    bounded by the parameter and no global ordering is needed.
    """
    total = blocks.count()
    n = max(1, math.ceil(total / products_per_file))
    grouped = blocks.groupBy(
        F.pmod(F.xxhash64("product_id"), F.lit(n)).alias("file_id")
    ).agg(F.array_sort(F.collect_list(F.struct("product_id", "block"))).alias("items"))
    return grouped.select(
        F.col("file_id").cast("bigint").alias("file_id"),
        F.format_string("dump-%05d.txt", F.col("file_id")).alias("file_name"),
        F.concat(
            F.lit("# Product catalog dump\nTotal items: "),
            F.size("items").cast("string"),
            F.lit("\n\n"),
            F.array_join(F.transform("items", lambda x: x["block"]), "\n\n"),
        ).alias("body"),
    )


def write_dump_text(files: DataFrame, path: str) -> None:
    """Write one text file per dump file under `path`, in folders `file_id=<n>`."""
    files.select("file_id", "body").write.mode("overwrite").partitionBy("file_id").text(path)
