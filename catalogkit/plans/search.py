"""Search and flatten jobs over the product_catalog table, with reference SQL for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalogkit.operators import search as S
from catalogkit.operators.unnest import explode_categories, explode_reviews
from catalogkit.sources.tables import read_table, write_result


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_catalog")


def search_title_job(spark: SparkSession, root: str, text: str = "Ri_er") -> DataFrame:
    return S.search_title(_catalog(spark, root), text)


def search_review_count_job(spark: SparkSession, root: str, op: str = ">", n=35) -> DataFrame:
    return S.search_review_count(_catalog(spark, root), op, n)


def search_avg_rating_job(spark: SparkSession, root: str, op: str = ">", x=4) -> DataFrame:
    return S.search_avg_rating(_catalog(spark, root), op, x)


def search_category_job(spark: SparkSession, root: str, text: str = "general") -> DataFrame:
    return S.search_category(_catalog(spark, root), text)


def search_review_rating_job(spark: SparkSession, root: str, op: str = ">", x=3) -> DataFrame:
    return S.search_review_rating(_catalog(spark, root), op, x)


def search_customer_job(
    spark: SparkSession, root: str, customer_id: str = "A10LYAG46PD"
) -> DataFrame:
    return S.search_customer(_catalog(spark, root), customer_id)


def explode_reviews_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the flat review table (to `target`, or a new work folder) and return it."""
    return write_result(spark, explode_reviews(_catalog(spark, root)), "reviews", target)


def explode_categories_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the flat category table (to `target`, or a new work folder) and return it."""
    return write_result(spark, explode_categories(_catalog(spark, root)), "categories", target)


# Reference SQL (DuckDB) for the jobs above with their default arguments.

SEARCH_TITLE_SQL = """
SELECT DISTINCT asin, title FROM product_catalog
WHERE lower(title) LIKE '%' || lower('Ri_er') || '%'
"""

SEARCH_REVIEW_COUNT_SQL = """
SELECT asin, reviews_summary.total AS total, title FROM product_catalog
WHERE reviews_summary.total > 35
"""

SEARCH_AVG_RATING_SQL = """
SELECT DISTINCT asin, reviews_summary.avg_rating AS avg_rating, title FROM product_catalog
WHERE reviews_summary.avg_rating > 4
"""

SEARCH_CATEGORY_SQL = """
SELECT DISTINCT product_id, title, c.category_id AS category_id, c.category_name AS category_name
FROM (SELECT product_id, title, unnest(categories) AS c FROM product_catalog)
WHERE lower(c.category_name) LIKE '%general%'
"""

SEARCH_REVIEW_RATING_SQL = """
SELECT DISTINCT asin, title, r.review_date AS review_date, r.customer_id AS customer_id,
       r.rating AS rating, r.votes AS votes, r.helpful AS helpful
FROM (SELECT asin, title, unnest(reviews) AS r FROM product_catalog)
WHERE r.rating > 3
"""

SEARCH_CUSTOMER_SQL = """
SELECT product_id, r.customer_id AS customer_id, title
FROM (SELECT product_id, title, unnest(reviews) AS r FROM product_catalog)
WHERE r.customer_id = 'A10LYAG46PD'
"""

EXPLODE_REVIEWS_SQL = """
SELECT product_id, asin, title, CAST(position AS INTEGER) AS position,
       r.review_date AS review_date, r.customer_id AS customer_id, r.rating AS rating,
       r.votes AS votes, r.helpful AS helpful
FROM (SELECT product_id, asin, title, unnest(reviews) AS r,
             generate_subscripts(reviews, 1) AS position FROM product_catalog)
"""

EXPLODE_CATEGORIES_SQL = """
SELECT product_id, asin, title, CAST(position AS INTEGER) AS position,
       c.category_id AS category_id, c.category_name AS category_name
FROM (SELECT product_id, asin, title, unnest(categories) AS c,
             generate_subscripts(categories, 1) AS position FROM product_catalog)
"""
