"""A catalog table that receives change merges for as long as one likes.

Each version of the table (see `versions`) holds::

    product_catalog.parquet   the catalog, with what each product applied last
    changes.parquet           changes merged since, only ever appended

A merge appends the latest change of each product in its batch; it reads nothing
of the table.  A reader joins the newest appended change of each product to the
catalog, so that order of arrival, repeated deliveries and batches run twice make
no difference.  Compaction writes the result as the catalog of the next version,
which starts without appended changes.

One writer at a time merges or compacts: a change appended to a version while its
successor is being written would be left behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogkit.operators.changes import latest_changes, merge_changes, with_applied
from catalogkit.schema import CANONICAL_COLUMNS
from catalogkit.sources.tables import table_path
from catalogkit.streaming.versions import exists, newest_version, write_version


def current_root(spark: SparkSession, path: str) -> str:
    """The folder in which other jobs find `product_catalog`, with all changes up to the last compaction."""
    root = newest_version(spark, path)
    if root is None:
        raise FileNotFoundError(f"no change table at {path}")
    return root


def create_change_table(
    spark: SparkSession, catalog: DataFrame, path: str, changes: DataFrame | None = None
) -> None:
    """Start a change table at `path` from a canonical catalog, with `changes` already merged if given."""
    if newest_version(spark, path):
        raise FileExistsError(f"there is a change table at {path}")
    rows = with_applied(catalog)
    rows = merge_changes(rows, changes) if changes is not None else rows
    write_version(spark, path, {"product_catalog": rows})


def merge_into_change_table(spark: SparkSession, path: str, changes: DataFrame) -> None:
    """Merge a batch of changes into the table at `path`."""
    latest_changes(changes).write.mode("append").parquet(table_path(current_root(spark, path), "changes"))


def read_change_table(spark: SparkSession, path: str, applied: bool = False) -> DataFrame:
    """The current table; with `applied` also the change that decided each product, and `listed`."""
    root = current_root(spark, path)
    rows = spark.read.parquet(table_path(root, "product_catalog"))
    if exists(spark, table_path(root, "changes")):
        rows = merge_changes(rows, spark.read.parquet(table_path(root, "changes")))
    return rows if applied else rows.select(*CANONICAL_COLUMNS)


def compact_change_table(spark: SparkSession, path: str) -> DataFrame:
    """Fold all merged changes into the catalog of a new version, and return it.

    Columns: the canonical ones, and changed_at and change_id of the change that
    decided the product, null if none did.  A table without appended changes
    stays as it is.
    """
    if exists(spark, table_path(current_root(spark, path), "changes")):
        write_version(spark, path, {"product_catalog": read_change_table(spark, path, applied=True)})
    return read_change_table(spark, path, applied=True).select(
        *CANONICAL_COLUMNS, F.col("applied_at").alias("changed_at"), F.col("applied_change_id").alias("change_id")
    )
