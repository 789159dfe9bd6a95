"""Approximate-figure jobs over product_catalog and review_feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalogkit.operators import approx as A
from catalogkit.sources.tables import read_table


def approx_distinct_reviewers_by_group_job(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_distinct_reviewers_by_group(read_table(spark, root, "product_catalog"))


def approx_salesrank_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_salesrank_quantiles(read_table(spark, root, "product_catalog"))


def approx_top_feed_products_job(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_top_feed_products(read_table(spark, root, "review_feed"))


def approx_daily_distinct_customers_job(spark: SparkSession, root: str) -> DataFrame:
    return A.approx_daily_distinct_customers(read_table(spark, root, "review_feed"))
