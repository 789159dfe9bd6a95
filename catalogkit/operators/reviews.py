"""Review analytics over the nested catalog.

Per-product figures are computed inside each row's reviews array with
higher-order functions, so they need no shuffle.  Figures across products
(per customer, group or month) explode the array and aggregate with Spark's
partial (map-side) aggregation, which keeps a hot customer or group from
landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogkit.functions.ratings import half_star


def _non_null(values: Column) -> Column:
    return F.filter(values, lambda x: x.isNotNull())


def _ratings(reviews: Column) -> Column:
    return _non_null(F.transform(reviews, lambda r: r["rating"]))


def _sum_long(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x.cast("long"))


def recompute_review_summary(products: DataFrame) -> DataFrame:
    """Each product's review summary recomputed from its own review lines."""
    reviews = F.col("reviews")
    ratings = _ratings(reviews)
    dates = _non_null(F.transform(reviews, lambda r: r["review_date"]))
    n = F.size(ratings).cast("long")
    s = _sum_long(ratings)
    return products.select(
        "product_id",
        F.size(reviews).cast("long").alias("review_lines"),
        F.size(F.array_distinct(_non_null(F.transform(reviews, lambda r: r["customer_id"]))))
        .cast("long")
        .alias("customers"),
        n.alias("rated"),
        F.when(n > 0, s / n).alias("mean_rating"),
        half_star(s, n).alias("half_star"),
        F.array_min(dates).alias("first_date"),
        F.array_max(dates).alias("last_date"),
    )


def review_summary_audit(products: DataFrame) -> DataFrame:
    """Products whose stored downloaded count or average disagrees with their review lines."""
    ratings = _ratings(F.col("reviews"))
    lines = F.size("reviews").cast("long")
    actual = half_star(_sum_long(ratings), F.size(ratings))
    stored_d = F.col("reviews_summary.downloaded")
    stored_a = F.col("reviews_summary.avg_rating")
    summary_present = (
        F.col("reviews_summary.total").isNotNull() | stored_d.isNotNull() | stored_a.isNotNull()
    )
    differs = (~stored_d.cast("long").eqNullSafe(lines)) | (~stored_a.eqNullSafe(actual))
    return products.where(summary_present & differs).select(
        "product_id",
        "asin",
        stored_d.alias("stored_downloaded"),
        lines.alias("review_lines"),
        stored_a.alias("stored_avg"),
        actual.alias("actual_avg"),
    )


def rating_histogram(products: DataFrame) -> DataFrame:
    """Review lines per star rating for every product with reviews; `other` is null or out of range."""
    ratings = F.col("reviews.rating")

    def count_rating(pred) -> Column:
        return F.size(F.filter(ratings, lambda x: pred(x))).cast("long")

    return products.where(F.size(ratings) > 0).select(
        "product_id",
        *[count_rating(lambda x, s=s: x == F.lit(s)).alias(f"r{s}") for s in range(1, 6)],
        count_rating(lambda x: x.isNull() | (x < 1) | (x > 5)).alias("other"),
    )


def group_review_stats(products: DataFrame) -> DataFrame:
    """Products and reviews per product_group, null being a group of its own."""
    ratings = _ratings(F.col("reviews"))
    per_product = products.select(
        "product_group",
        (F.size("reviews") > 0).cast("long").alias("reviewed"),
        F.size("reviews").cast("long").alias("lines"),
        _sum_long(ratings).alias("rating_sum"),
        F.size(ratings).cast("long").alias("rated"),
        F.col("reviews_summary.total").cast("long").alias("stored_total"),
    )
    stats = per_product.groupBy("product_group").agg(
        F.count("*").alias("products"),
        F.sum("reviewed").alias("reviewed"),
        F.sum("lines").alias("review_lines"),
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("rated").alias("rated"),
        F.sum("stored_total").alias("stored_total"),
    )
    reviewers = (
        products.select(
            "product_group", F.explode(F.col("reviews.customer_id")).alias("c")
        )
        .where(F.col("c").isNotNull())
        .groupBy("product_group")
        .agg(F.countDistinct("c").alias("customers"))
        .withColumnRenamed("product_group", "g")
    )
    joined = stats.join(reviewers, stats["product_group"].eqNullSafe(reviewers["g"]), "left")
    return joined.select(
        "product_group",
        "products",
        "reviewed",
        "review_lines",
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        F.when(F.col("rated") > 0, F.col("rating_sum") / F.col("rated")).alias("mean_rating"),
        "stored_total",
    )


def _review_rows(products: DataFrame, *cols: str) -> DataFrame:
    return products.select(*cols, F.inline("reviews"))


def customer_review_stats(products: DataFrame) -> DataFrame:
    """A profile of every reviewer: volume, products, favourability, votes and time span."""
    rows = _review_rows(products, "product_id").where(F.col("customer_id").isNotNull())
    return rows.groupBy("customer_id").agg(
        F.count("*").alias("review_lines"),
        F.countDistinct("product_id").alias("products"),
        F.avg("rating").alias("mean_rating"),
        F.count(F.when(F.col("rating") > 3, 1)).alias("favorable"),
        F.coalesce(F.sum("votes"), F.lit(0)).cast("long").alias("votes"),
        F.coalesce(F.sum("helpful"), F.lit(0)).cast("long").alias("helpful"),
        F.min("review_date").alias("first_date"),
        F.max("review_date").alias("last_date"),
    )


def top_reviewers(products: DataFrame, n: int = 100) -> DataFrame:
    """The n customers with the most review lines, ties by customer_id; rank from 1."""
    counts = (
        _review_rows(products, "product_id")
        .where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(F.count("*").alias("review_lines"), F.countDistinct("product_id").alias("products"))
    )
    top = counts.orderBy(F.desc("review_lines"), F.asc("customer_id")).limit(n)
    w = Window.orderBy(F.desc("review_lines"), F.asc("customer_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "customer_id", "review_lines", "products"
    )


def repeat_reviews(products: DataFrame) -> DataFrame:
    """(customer, product) pairs with two or more review lines, and whether they are all identical."""
    rows = _review_rows(products, "product_id").where(F.col("customer_id").isNotNull())
    line = F.struct("review_date", "customer_id", "rating", "votes", "helpful")
    return (
        rows.groupBy("customer_id", "product_id")
        .agg(
            F.count("*").alias("lines"),
            F.countDistinct("rating").alias("distinct_ratings"),
            F.min(line).alias("lo"),
            F.max(line).alias("hi"),
        )
        .where(F.col("lines") >= 2)
        .select(
            "customer_id",
            "product_id",
            "lines",
            "distinct_ratings",
            F.col("lo").eqNullSafe(F.col("hi")).alias("identical"),
        )
    )


def duplicate_review_lines(products: DataFrame) -> DataFrame:
    """Review lines that occur two or more times within one product's reviews."""
    keys = ["product_id", "review_date", "customer_id", "rating", "votes", "helpful"]
    return (
        _review_rows(products, "product_id")
        .groupBy(*keys)
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") >= 2)
    )


def monthly_review_counts(products: DataFrame) -> DataFrame:
    """Review lines, reviewers and mean rating per calendar month and product group."""
    rows = _review_rows(products, "product_group").where(F.col("review_date").isNotNull())
    return rows.groupBy(F.trunc("review_date", "month").alias("month"), "product_group").agg(
        F.count("*").alias("review_lines"),
        F.countDistinct("customer_id").alias("customers"),
        F.avg("rating").alias("mean_rating"),
    )


def helpful_reviews_top(products: DataFrame, n: int = 3) -> DataFrame:
    """Per product, the n reviews with the highest helpful/votes score.

    Ties go to more votes, then the earlier date (nulls last), then customer_id,
    then the higher rating.  The ranking sorts each product's own array, so no
    shuffle is needed.
    """
    candidates = F.filter(
        "reviews", lambda r: (r["votes"] > 0) & r["helpful"].isNotNull()
    )
    keyed = F.transform(
        candidates,
        lambda r: F.struct(
            (-(r["helpful"] / r["votes"])).alias("k1"),
            (-r["votes"]).alias("k2"),
            r["review_date"].isNull().alias("k3"),
            r["review_date"].alias("k4"),
            r["customer_id"].isNull().alias("k5"),
            r["customer_id"].alias("k6"),
            (-r["rating"]).alias("k7"),
            r.alias("r"),
        ),
    )
    top = F.slice(F.sort_array(keyed), 1, n)
    return products.select("product_id", F.posexplode(top).alias("pos", "e")).select(
        "product_id",
        (F.col("pos") + 1).cast("int").alias("rank"),
        "e.r.review_date",
        "e.r.customer_id",
        "e.r.rating",
        "e.r.votes",
        "e.r.helpful",
        (F.col("e.r.helpful") / F.col("e.r.votes")).alias("score"),
    )
