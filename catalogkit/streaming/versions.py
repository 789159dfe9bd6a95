"""Tables in numbered versions, so that readers always find a complete one.

Layout under a folder::

    version=0/<table>.parquet   one or more tables that belong together
    version=0/_COMPLETE         written last: readers may use this version
    version=1/...

Readers take the newest complete version; those that still read the one before
are not disturbed, as nothing is deleted.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from catalogkit.sources.tables import table_path

COMPLETE = "_COMPLETE"


def _file_system(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    files, target = _file_system(spark, path)
    return files.exists(target)


def _numbers(spark: SparkSession, path: str) -> list[int]:
    """The numbers of all versions, complete or not."""
    files, target = _file_system(spark, path)
    names = [f.getPath().getName() for f in files.listStatus(target)] if files.exists(target) else []
    return sorted(int(m[1]) for m in map(re.compile(r"version=(\d+)").fullmatch, names) if m)


def newest_version(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest complete version, from which any catalog job can read its tables."""
    for number in reversed(_numbers(spark, path)):
        root = f"{path.rstrip('/')}/version={number}"
        if exists(spark, f"{root}/{COMPLETE}"):
            return root
    return None


def write_version(spark: SparkSession, path: str, tables: dict[str, DataFrame]) -> None:
    """Write `tables` as the next version; the number of one that was never completed is not used again."""
    root = f"{path.rstrip('/')}/version={max(_numbers(spark, path), default=-1) + 1}"
    for name, rows in tables.items():
        rows.write.mode("errorifexists").parquet(table_path(root, name))
    files, marker = _file_system(spark, f"{root}/{COMPLETE}")
    files.create(marker, False).close()
