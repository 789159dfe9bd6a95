"""The review feed: distinct events, validation, lateness, sessions, counts and catalog merges.

The feed is delivered at least once: copies share an event_id, and a resent
copy has a later received_at.  Every figure here is computed over *distinct
events*, each event's earliest copy, found with one `min_by` aggregation that
Spark combines map-side before the shuffle.  One product and one customer
carry a large share of all events; aggregations keyed on them rely on that
partial aggregation, and the per-customer session pass is split by day first
so that no customer's whole history is ordered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from catalogkit.functions.ratings import half_star
from catalogkit.functions.timeutil import (
    MICROS_PER_HOUR,
    day_end,
    utc_date,
    utc_hour,
    whole_seconds_between,
)
from catalogkit.schema import CANONICAL_COLUMNS

FEED_COLUMNS = [
    "event_id",
    "asin",
    "customer_id",
    "rating",
    "votes",
    "helpful",
    "posted_at",
    "received_at",
]

# Validation rules in the order they are checked; an event's reason is the first it breaks.
RULES = ("no_customer", "bad_rating", "helpful_over_votes", "unknown_product")

SESSION_GAP_SECONDS = 30 * 60


def trimmed_customer(c: Column) -> Column:
    """A customer id with surrounding white space removed; empty becomes null."""
    t = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.when(t != "", t)


def earliest_copies(feed: DataFrame) -> DataFrame:
    """One row per event_id: the copy with the earliest received_at."""
    rest = [c for c in FEED_COLUMNS if c != "event_id"]
    return (
        feed.groupBy("event_id")
        .agg(F.min_by(F.struct(*rest), F.col("received_at")).alias("e"))
        .select("event_id", *[F.col(f"e.{c}").alias(c) for c in rest])
    )


def with_reason(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Events plus `reason`, the first rule each breaks, null for valid events."""
    known = catalog.select(F.col("asin").alias("_known")).distinct()
    flagged = events.join(known, events["asin"] == known["_known"], "left")
    rating = F.col("rating")
    reason = (
        F.when(trimmed_customer(F.col("customer_id")).isNull(), F.lit("no_customer"))
        .when(rating.isNull() | (rating < 1) | (rating > 5), F.lit("bad_rating"))
        .when(F.col("helpful") > F.col("votes"), F.lit("helpful_over_votes"))
        .when(F.col("_known").isNull(), F.lit("unknown_product"))
    )
    return flagged.select(*events.columns, reason.alias("reason"))


def quarantine(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """event_id, asin, customer_id, received_at, reason of every invalid distinct event."""
    return (
        with_reason(events, catalog)
        .where(F.col("reason").isNotNull())
        .select("event_id", "asin", "customer_id", "received_at", "reason")
    )


def valid_events(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct events breaking no rule."""
    return with_reason(events, catalog).where(F.col("reason").isNull()).drop("reason")


def late_arrivals(events: DataFrame) -> DataFrame:
    """Events whose earliest copy arrived more than an hour after posting."""
    late = F.unix_micros("received_at") - F.unix_micros("posted_at") > F.lit(MICROS_PER_HOUR)
    return events.where(late).select(
        "event_id",
        "asin",
        "posted_at",
        "received_at",
        whole_seconds_between(F.col("posted_at"), F.col("received_at")).alias("delay_seconds"),
    )


def customer_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Per customer, sessions of events no more than `gap_seconds` apart in posted_at order.

    Sessions are first cut within each (customer, UTC day), in parallel; the
    day pieces are then chained per customer, a piece continuing the previous
    session when it starts within the gap of that session's end.  Only the
    pieces, not the events, are ordered per customer.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    rows = events.select(
        trimmed_customer(F.col("customer_id")).alias("customer_id"),
        "event_id",
        "asin",
        F.unix_micros("posted_at").alias("t"),
    ).where(F.col("customer_id").isNotNull() & F.col("t").isNotNull())
    rows = rows.withColumn("day", F.floor(F.col("t") / F.lit(24 * MICROS_PER_HOUR)))
    in_day = Window.partitionBy("customer_id", "day").orderBy("t", "event_id")
    rows = rows.withColumn(
        "piece",
        F.sum(
            F.when(F.col("t") - F.lag("t").over(in_day) > gap, 1).otherwise(0)
        ).over(in_day.rowsBetween(Window.unboundedPreceding, 0)),
    )
    pieces = rows.groupBy("customer_id", "day", "piece").agg(
        F.min("t").alias("start"), F.max("t").alias("end")
    )
    chain = Window.partitionBy("customer_id").orderBy("start", "day", "piece")
    running_end = F.max("end").over(chain.rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.withColumn(
        "session",
        F.sum(
            F.when(running_end.isNull() | (F.col("start") - running_end > gap), 1).otherwise(0)
        ).over(chain.rowsBetween(Window.unboundedPreceding, 0)),
    )
    labelled = rows.join(pieces.select("customer_id", "day", "piece", "session"), ["customer_id", "day", "piece"])
    return labelled.groupBy("customer_id", "session").agg(
        F.timestamp_micros(F.min("t")).alias("session_start"),
        F.timestamp_micros(F.max("t")).alias("session_end"),
        F.count("*").alias("events"),
        F.countDistinct("asin").alias("products"),
    ).drop("session")


def unknown_products(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """ASINs of distinct events that name no catalog product, with their event figures."""
    return (
        events.join(catalog.select("asin"), "asin", "left_anti")
        .groupBy("asin")
        .agg(
            F.count("*").alias("events"),
            F.countDistinct(trimmed_customer(F.col("customer_id"))).alias("customers"),
            F.min("posted_at").alias("first_posted_at"),
            F.max("posted_at").alias("last_posted_at"),
        )
    )


def new_customers(valid: DataFrame, catalog: DataFrame) -> DataFrame:
    """Customers with valid feed events and no review element in the catalog."""
    reviewed = catalog.select(
        F.explode(F.col("reviews.customer_id")).alias("customer_id")
    ).where(F.col("customer_id").isNotNull())
    posting = valid.select(
        trimmed_customer(F.col("customer_id")).alias("customer_id"), "asin", "posted_at"
    )
    return (
        posting.join(reviewed, "customer_id", "left_anti")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("events"),
            F.countDistinct("asin").alias("products"),
            F.min("posted_at").alias("first_posted_at"),
        )
    )


def counted_in_time(events: DataFrame, window_start: Column, window_end: Column, allowance_us: int) -> DataFrame:
    """Events whose earliest copy arrived before their window's end plus the allowance."""
    deadline = F.unix_micros(window_end) + F.lit(allowance_us)
    return events.withColumn("window", window_start).where(
        F.unix_micros("received_at") < deadline
    )


def daily_counts(events: DataFrame, allowance_hours: int = 48) -> DataFrame:
    """Per (asin, UTC posting day): counted events, rated events and their mean rating."""
    day = utc_date(F.col("posted_at"))
    counted = counted_in_time(events, day, day_end(day), allowance_hours * MICROS_PER_HOUR)
    good = F.col("rating").between(1, 5)
    return counted.groupBy("asin", F.col("window").alias("day")).agg(
        F.count("*").alias("reviews"),
        F.count(F.when(good, 1)).alias("rated"),
        F.avg(F.when(good, F.col("rating"))).alias("mean_rating"),
    )


def hourly_counts(events: DataFrame, allowance_hours: int = 2) -> DataFrame:
    """Per (asin, UTC posting hour): events that arrived within the allowance."""
    hour = utc_hour(F.col("posted_at"))
    end = F.timestamp_micros(F.unix_micros(hour) + F.lit(MICROS_PER_HOUR))
    counted = counted_in_time(events, hour, end, allowance_hours * MICROS_PER_HOUR)
    return counted.groupBy(F.col("window").alias("hour"), "asin").agg(F.count("*").alias("reviews"))


def top_per_hour(counts: DataFrame, n: int = 10) -> DataFrame:
    """The n asins with the most reviews per hour, ties by asin; rank from 1."""
    w = Window.partitionBy("hour").orderBy(F.desc("reviews"), F.asc("asin"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("hour", F.col("rank").cast("int").alias("rank"), "asin", "reviews")
    )


def running_ratings(valid: DataFrame) -> DataFrame:
    """Per asin: valid events, their rating sum and mean, and the latest posted_at."""
    return valid.groupBy("asin").agg(
        F.count("*").alias("reviews"),
        F.sum(F.col("rating").cast("long")).alias("rating_sum"),
        (F.sum("rating") / F.count("*")).alias("mean_rating"),
        F.max("posted_at").alias("last_posted_at"),
    )


def review_elements(valid: DataFrame, *more: str) -> DataFrame:
    """Valid events as catalog review elements: asin, posted_at, event_id, the element and `more` columns."""
    return valid.select(
        "asin",
        "posted_at",
        "event_id",
        F.struct(
            utc_date(F.col("posted_at")).alias("review_date"),
            trimmed_customer(F.col("customer_id")).alias("customer_id"),
            F.col("rating"),
            F.col("votes"),
            F.col("helpful"),
        ).alias("r"),
        *more,
    )


def merge_reviews(catalog: DataFrame, elements: DataFrame) -> DataFrame:
    """The catalog with new review elements appended in (posted_at, event_id) order.

    Elements are combined per product into one sorted array, then joined to
    the catalog; a product with new reviews gets its downloaded and total
    raised by their number and its average recomputed over the whole array.
    """
    added = elements.groupBy("asin").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("posted_at", "event_id", "r"))), lambda x: x["r"]
        ).alias("new")
    )
    joined = catalog.join(added, "asin", "left")
    n_new = F.size("new")
    merged = F.concat("reviews", "new")
    ratings = F.filter(F.transform(merged, lambda r: r["rating"]), lambda x: x.isNotNull())
    total = F.aggregate(ratings, F.lit(0).cast("long"), lambda a, x: a + x.cast("long"))
    s = F.col("reviews_summary")
    summary = F.struct(
        (F.coalesce(s["total"], F.lit(0)) + n_new).cast("int").alias("total"),
        (F.coalesce(s["downloaded"], F.lit(0)) + n_new).cast("int").alias("downloaded"),
        half_star(total, F.size(ratings)).alias("avg_rating"),
    )
    has_new = F.col("new").isNotNull()
    return joined.select(
        *[
            c
            for c in CANONICAL_COLUMNS
            if c not in ("reviews_summary", "reviews")
        ],
        F.when(has_new, summary).otherwise(s).alias("reviews_summary"),
        F.when(has_new, merged).otherwise(F.col("reviews")).alias("reviews"),
    ).select(*CANONICAL_COLUMNS)
