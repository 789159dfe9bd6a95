"""Entry point: run the logged search and recommend requests against product_catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalogkit.operators.requests import run_requests
from catalogkit.sources.tables import read_table


def run_search_requests_job(spark: SparkSession, root: str) -> DataFrame:
    return run_requests(
        read_table(spark, root, "product_catalog"), read_table(spark, root, "search_requests")
    )
