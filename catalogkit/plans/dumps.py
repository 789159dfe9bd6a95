"""Dump file jobs: file checks, quarantine report, repeated products and dump export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalogkit.operators import dumpcheck as D
from catalogkit.sources.dump_writer import dump_files, render_blocks, write_dump_text
from catalogkit.sources.tables import fresh_folder, read_table, write_result


def _dump(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dump_text")


def dump_file_check_job(spark: SparkSession, root: str) -> DataFrame:
    return D.dump_file_check(_dump(spark, root))


def dump_quarantine_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the quarantine report (to `target`, or a new work folder) and return it."""
    return write_result(spark, D.dump_quarantine(_dump(spark, root)), "dump-quarantine", target)


def dump_duplicate_products_job(spark: SparkSession, root: str) -> DataFrame:
    return D.dump_duplicate_products(_dump(spark, root))


def export_catalog_dump_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write product_catalog as dump text files under `target` (or a new work folder).

    Returns the rendered blocks, product_id and block, read back from a table
    written beside the text files.
    """
    target = target or fresh_folder(spark, "catalog-dump")
    blocks = write_result(
        spark, render_blocks(read_table(spark, root, "product_catalog")), "", target + "/blocks"
    )
    write_dump_text(dump_files(blocks), target + "/text")
    return blocks
