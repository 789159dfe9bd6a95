"""Approximate figures with stated error bounds, from Spark's sketches.

Distinct counts use HyperLogLog++ (`approx_count_distinct`) with a relative
standard deviation well inside each bound; quantiles use Spark's
Greenwald-Khanna summary (`percentile_approx`), which returns values of the
data.  Sketches merge map-side, so a hot group costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogkit.functions.timeutil import utc_date
from catalogkit.operators.feed import earliest_copies, trimmed_customer

# HyperLogLog++ relative standard deviation: a 5% bound is five deviations away.
GROUP_RSD = 0.01
# Largest candidate list for heavy hitters that is broadcast rather than shuffled.
MAX_BROADCAST_CANDIDATES = 100_000
# Percentile accuracy: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_reviewers_by_group(products: DataFrame, rsd: float = GROUP_RSD) -> DataFrame:
    """Per non-null product_group, the estimated number of distinct reviewers (0 if none)."""
    ids = F.col("reviews.customer_id")
    return (
        products.where(F.col("product_group").isNotNull())
        .select("product_group", F.explode_outer(ids).alias("customer_id"))
        .groupBy("product_group")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_reviewers"))
    )


def approx_salesrank_quantiles(
    products: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Per non-null product_group with ranked products: n and the 50th, 90th, 99th percentile ranks."""
    q = F.percentile_approx("salesrank", [0.5, 0.9, 0.99], accuracy)
    return (
        products.where(F.col("product_group").isNotNull() & (F.col("salesrank") >= 1))
        .groupBy("product_group")
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select(
            "product_group",
            "n",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_top_feed_products(
    feed: DataFrame, share: float = 0.01, candidate_share: float = 0.005
) -> DataFrame:
    """Products with at least `share` of the distinct feed events, with their event counts.

    Raw rows per asin (copies included) are counted with partial aggregation;
    an asin's raw count is never below its distinct count, so every product
    with `share` of the distinct events has at least `candidate_share` of an
    estimate of them.  At most 1 / candidate_share times the copy factor of
    products qualify, and only their rows are de-duplicated exactly.  The
    total of distinct events is estimated with a fine HyperLogLog++ sketch.
    """
    total = feed.agg(F.approx_count_distinct("event_id", GROUP_RSD)).first()[0] or 0
    if total == 0:
        return feed.sparkSession.createDataFrame([], "asin string, approx_events double")
    raw = feed.groupBy("asin").agg(F.count("*").alias("raw"))
    candidates = raw.where(F.col("raw") >= F.lit(candidate_share * total)).select("asin")
    # At most rows / (candidate_share * total) asins qualify: a few hundred unless the
    # feed is mostly copies.  The list is broadcast only when it is that small.
    wanted = F.broadcast(candidates) if candidates.count() <= MAX_BROADCAST_CANDIDATES else candidates
    events = (
        feed.join(wanted, "asin", "left_semi")
        .select("asin", "event_id")
        .distinct()
        .groupBy("asin")
        .agg(F.count("*").cast("double").alias("approx_events"))
    )
    # Between the 0.8 share that must be left out and the full share that must be kept.
    cut = 0.9 * share * total
    return events.where(F.col("approx_events") >= F.lit(cut))


def approx_daily_distinct_customers(feed: DataFrame) -> DataFrame:
    """Per UTC posting day: the distinct events with a customer, and the distinct customers.

    A sketch cannot promise a 2% bound on every day at once, so customers are
    counted exactly: (day, customer) pairs are combined map-side, then counted
    per day.  The hot customer spreads over its posting days.
    """
    events = (
        earliest_copies(feed)
        .select(
            utc_date(F.col("posted_at")).alias("day"),
            trimmed_customer(F.col("customer_id")).alias("customer_id"),
        )
        .where(F.col("customer_id").isNotNull() & F.col("day").isNotNull())
    )
    per_pair = events.groupBy("day", "customer_id").agg(F.count("*").alias("events"))
    return per_pair.groupBy("day").agg(
        F.sum("events").alias("events"),
        F.count("*").cast("double").alias("approx_customers"),
    )
