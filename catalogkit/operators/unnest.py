"""Flatten the nested catalog into one row per review or per category node."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_reviews(products: DataFrame) -> DataFrame:
    """One row per review element, with its 1-based position and its product's keys."""
    return products.select(
        "product_id", "asin", "title", F.posexplode("reviews").alias("pos", "r")
    ).select(
        "product_id",
        "asin",
        "title",
        (F.col("pos") + 1).cast("int").alias("position"),
        "r.review_date",
        "r.customer_id",
        "r.rating",
        "r.votes",
        "r.helpful",
    )


def explode_categories(products: DataFrame) -> DataFrame:
    """One row per category node, ancestors and repeats included, with its 1-based position."""
    return products.select(
        "product_id", "asin", "title", F.posexplode("categories").alias("pos", "c")
    ).select(
        "product_id",
        "asin",
        "title",
        (F.col("pos") + 1).cast("int").alias("position"),
        "c.category_id",
        "c.category_name",
    )
