"""Checks over raw dump files: declared counts, flawed content and repeated products.

All checks read the same blocks as ingest (`split_blocks`), work line by line
inside each block with higher-order functions, and aggregate once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogkit.sources.dump import (
    KNOWN_KEYS,
    file_blocks,
    is_product_block,
    key_value,
    parse_review_date,
    review_date_text,
    split_blocks,
    top_value,
)


def dump_file_check(dump_text: DataFrame) -> DataFrame:
    """Per file: the declared item count, the product blocks found, whether they match, CRLF use."""
    blocks = file_blocks(F.col("body"))
    declared_text = F.regexp_extract(
        F.try_element_at(blocks, F.lit(1)), r"(?m)Total items:[ \t]*(.*?)[ \t]*$", 1
    )
    declared = F.when(
        F.try_element_at(blocks, F.lit(1)).rlike("Total items:"), declared_text.try_cast("bigint")
    )
    found = F.size(F.filter(blocks, is_product_block)).cast("long")
    return dump_text.select(
        "file_id",
        "file_name",
        declared.alias("declared"),
        found.alias("blocks"),
        F.coalesce(declared == found, F.lit(False)).alias("matches"),
        F.col("body").contains("\r\n").alias("crlf"),
    )


def product_blocks(dump_text: DataFrame) -> DataFrame:
    """file_id, block_no, block and trimmed asin of every product block."""
    return (
        split_blocks(dump_text)
        .where(is_product_block(F.col("block")))
        .select("file_id", "block_no", "block", top_value(F.col("block"), "ASIN").alias("asin"))
    )


def _line_key(line: Column) -> Column:
    return F.trim(F.regexp_extract(line, r"^([^:]*):", 1))


def _is_unknown_key_line(line: Column) -> Column:
    indented = line.rlike(r"^[ \t]")
    stripped = F.regexp_replace(line, r"^[ \t]+|[ \t]+$", "")
    path = stripped.startswith("|")
    review = line.contains("cutomer:")
    gone = stripped == F.lit("discontinued product")
    has_colon = line.contains(":")
    known = _line_key(line).isin(*KNOWN_KEYS)
    return indented & ~path & ~review & ~gone & has_colon & ~known


def _similar_count_differs(block: Column) -> Column:
    value = key_value(block, "similar")
    tokens = F.filter(F.split(F.coalesce(value, F.lit("")), r"\s+"), lambda t: t != "")
    declared = F.element_at(tokens, 1).try_cast("int")
    listed = F.size(tokens) - 1
    return value.isNotNull() & (declared.isNull() | (declared != listed))


def dump_quarantine(dump_text: DataFrame) -> DataFrame:
    """(file_id, asin, reason, occurrences) for every kind of flaw found in the product blocks."""
    block = F.col("block")
    lines = F.split(block, "\n")
    review_lines = F.filter(lines, lambda l: l.contains("cutomer:"))
    findings = F.array(
        F.struct(
            F.lit("missing_id").alias("reason"),
            F.when(~block.rlike(r"(?m)^[ \t]*Id:"), 1).otherwise(0).cast("long").alias("n"),
        ),
        F.struct(
            F.lit("bad_date").alias("reason"),
            F.size(
                F.filter(review_lines, lambda l: parse_review_date(review_date_text(l)).isNull())
            )
            .cast("long")
            .alias("n"),
        ),
        F.struct(
            F.lit("unknown_key").alias("reason"),
            F.size(F.filter(lines, _is_unknown_key_line)).cast("long").alias("n"),
        ),
        F.struct(
            F.lit("empty_value").alias("reason"),
            F.size(
                F.filter(lines, lambda l: l.rlike(r"^[ \t]*(?:title|group|salesrank):[ \t]*$"))
            )
            .cast("long")
            .alias("n"),
        ),
        F.struct(
            F.lit("similar_count").alias("reason"),
            F.when(_similar_count_differs(block), 1).otherwise(0).cast("long").alias("n"),
        ),
    )
    return (
        product_blocks(dump_text)
        .select("file_id", "asin", F.inline(findings))
        .where(F.col("n") > 0)
        .groupBy("file_id", "asin", "reason")
        .agg(F.sum("n").alias("occurrences"))
    )


def dump_duplicate_products(dump_text: DataFrame) -> DataFrame:
    """ASINs found in two or more product blocks, with their files and distinct block texts.

    Block texts are compared by a SHA-256 digest of the text with trailing
    white space removed from each line, so only digests are shuffled.
    """
    normal = F.regexp_replace(F.col("block"), r"(?m)[ \t\x0B\f\r]+$", "")
    return (
        product_blocks(dump_text)
        .where(F.col("asin").isNotNull())
        .select("asin", "file_id", F.sha2(normal, 256).alias("digest"))
        .groupBy("asin")
        .agg(
            F.count("*").alias("blocks"),
            F.countDistinct("file_id").alias("files"),
            F.countDistinct("digest").alias("variants"),
        )
        .where(F.col("blocks") >= 2)
    )
