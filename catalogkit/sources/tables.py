"""Reading and writing the catalog's Parquet tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "product_catalog",
    "dump_text",
    "catalog_jsonl",
    "review_feed",
    "catalog_changes",
    "recommend_requests",
    "search_requests",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table `name` under the folder `root`."""
    return spark.read.parquet(table_path(root, name))


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is the session's checkpoint folder (`spark.checkpoint.dir`).  Only when
    the session names none is one set, under the session's warehouse folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        configured = warehouse.rstrip("/") + "/catalogkit-checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_folder(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the work root, for one run of one job."""
    return f"{work_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write `df` as a Parquet table at `path`."""
    df.write.mode(mode).parquet(path)


def replace_table(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df`, which may have been read from it.

    The new contents are first written as a Parquet table in the shared work
    folder, which cuts their lineage from the files about to be replaced and
    keeps a complete copy should the overwrite be interrupted; then the table
    is rewritten from that copy and read back.
    """
    staged = fresh_folder(spark, "staged")
    df.write.parquet(staged)
    spark.read.parquet(staged).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def write_result(
    spark: SparkSession, df: DataFrame, label: str, target: str | None = None
) -> DataFrame:
    """Write `df` as a Parquet table and return the table read back.

    The table goes to `target`, overwriting it, or when no target is given to
    a new folder under the shared work root.
    """
    path = target or fresh_folder(spark, label)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def stream_source(spark: SparkSession, root: str, name: str) -> str:
    """A path for Structured Streaming's file source that covers the table `name`.

    The file source watches folders; a table stored as a single file is named
    by a glob matching just that file.
    """
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    return path + "*"
