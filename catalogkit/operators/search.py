"""The six catalog searches.

Arguments are validated in Python and passed to Spark as literals.  Each search
is a scan, a filter and at most one de-duplicating aggregation; filters on
nested arrays run before the explode so only matching elements become rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogkit.functions.compare import (
    check_operator,
    compare,
    lower_contains,
    parse_integer,
    parse_number,
)


def search_title(products: DataFrame, text: str) -> DataFrame:
    """Distinct (asin, title) whose title contains `text`, ignoring case; `%` and `_` are wildcards."""
    return (
        products.where(lower_contains(F.col("title"), text))
        .select("asin", "title")
        .distinct()
    )


def search_review_count(products: DataFrame, op: str, n) -> DataFrame:
    """Products whose stored review total compares true against the integer `n`."""
    check_operator(op)
    value = parse_integer(n)
    return products.where(compare(F.col("reviews_summary.total"), op, value)).select(
        "asin", F.col("reviews_summary.total").alias("total"), "title"
    )


def search_avg_rating(products: DataFrame, op: str, x) -> DataFrame:
    """Products whose stored average rating compares true against the number `x`."""
    check_operator(op)
    value = parse_number(x)
    return (
        products.where(compare(F.col("reviews_summary.avg_rating"), op, value))
        .select("asin", "reviews_summary", "title")
        .distinct()
        .select("asin", F.col("reviews_summary.avg_rating").alias("avg_rating"), "title")
    )


def search_category(products: DataFrame, text: str) -> DataFrame:
    """Distinct (product_id, title, category_id, category_name) of nodes whose name contains `text`."""
    matching = F.filter("categories", lambda c: lower_contains(c["category_name"], text))
    return (
        products.select("product_id", "title", F.inline(matching))
        .select("product_id", "title", "category_id", "category_name")
        .distinct()
    )


def search_review_rating(products: DataFrame, op: str, x) -> DataFrame:
    """Distinct individual reviews, over all products, whose rating compares true against `x`."""
    check_operator(op)
    value = parse_number(x)
    matching = F.filter("reviews", lambda r: compare(r["rating"], op, value))
    return (
        products.select("asin", "title", F.inline(matching))
        .select("asin", "title", "review_date", "customer_id", "rating", "votes", "helpful")
        .distinct()
    )


def search_customer(products: DataFrame, customer_id: str) -> DataFrame:
    """Every review element written by `customer_id` (exact match), one row each."""
    if customer_id is None:
        raise ValueError("customer id must not be null")
    # Only the customer_id field of the review elements is read from storage.
    matching = F.filter(F.col("reviews.customer_id"), lambda c: c == F.lit(customer_id))
    return products.select(
        "product_id", F.explode(matching).alias("customer_id"), "title"
    )
