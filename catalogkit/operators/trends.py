"""Reports that set the review feed against the catalog: retention, trends, attributes as of posting.

Events given to these functions are distinct (see `operators.feed.earliest_copies`).
One product and one customer may hold a large share of them, so everything is
summed per day, week or month before it is brought together per product or
customer: what one task then holds grows with the calendar, not with the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogkit.functions.timeutil import utc_date
from catalogkit.operators.changes import known_changes, product_versions
from catalogkit.operators.feed import trimmed_customer


def top_rated_by_category(catalog: DataFrame, n: int = 10, readers: int = 10, stars: int = 3) -> DataFrame:
    """The n best-rated products of every category, at any depth.

    A product's score is its mean rating as if `readers` more people had given
    it `stars`, so that a handful of ratings cannot take the lead.  Ties go to
    more ratings, then to the smaller product_id.
    """
    given = F.filter(F.transform("reviews", lambda r: r["rating"]), lambda r: r.isNotNull())
    rated = catalog.select(
        "product_id",
        "asin",
        "title",
        F.size(given).cast("bigint").alias("ratings"),
        F.aggregate(given, F.lit(0).cast("bigint"), lambda s, r: s + r).alias("rating_sum"),
        F.array_distinct(F.transform("categories", lambda c: c["category_id"])).alias("ids"),
    ).where("ratings > 0")
    score = (F.col("rating_sum") + readers * stars) / (F.col("ratings") + readers)
    best = Window.partitionBy("category_id").orderBy(F.desc("score"), F.desc("ratings"), "product_id")
    return (
        rated.select("*", score.alias("score"), F.explode("ids").alias("category_id"))
        .where("category_id IS NOT NULL")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= n)
        .select("category_id", "rank", "product_id", "asin", "title", "ratings", "score")
    )


def reviewer_retention(catalog: DataFrame, events: DataFrame) -> DataFrame:
    """By month of first review, how many customers write reviews in each later month.

    `events` are the valid events of the feed; the catalog's dated reviews count too.
    """
    past = catalog.select(F.explode("reviews").alias("r")).select("r.customer_id", F.col("r.review_date").alias("day"))
    posted = events.select("customer_id", utc_date(F.col("posted_at")).alias("day"))
    months = (
        past.unionByName(posted)
        .select(trimmed_customer(F.col("customer_id")).alias("customer_id"), F.trunc("day", "month").alias("month"))
        .where("customer_id IS NOT NULL AND month IS NOT NULL")
    )
    active = months.groupBy("customer_id").agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
    later = F.months_between("month", "cohort").cast("int")
    counts = (
        active.select("cohort", F.explode("months").alias("month"))
        .groupBy("cohort", later.alias("months_later"))
        .agg(F.count("*").alias("customers"))
    )
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort"))
    return counts.withColumn("cohort_size", size).select(
        "cohort", "months_later", "cohort_size", "customers", (F.col("customers") / F.col("cohort_size")).alias("retention")
    )


def product_trends(catalog: DataFrame, events: DataFrame) -> DataFrame:
    """Per product, its weeks in the feed and whether its share of all reviews rises or falls.

    `events` are the valid events of the feed; products that share an ASIN each
    get all of its events.  Shares are compared as fractions, without rounding.
    """
    weekly = events.groupBy("asin", F.trunc(utc_date(F.col("posted_at")), "week").alias("week")).agg(
        F.count("*").alias("reviews"), F.sum("rating").alias("stars")
    )
    week = F.struct("week", "reviews", (F.col("stars") / F.col("reviews")).alias("mean_rating"))
    recent = weekly.groupBy("asin").agg(
        F.sort_array(F.collect_list(week)).alias("weeks"),
        F.sum("reviews").alias("feed_reviews"),
        (F.sum("stars") / F.sum("reviews")).alias("feed_mean_rating"),
    )
    given = F.filter(F.transform("reviews", lambda r: r["rating"]), lambda r: r.isNotNull())
    stars = F.aggregate(given, F.lit(0).cast("bigint"), lambda s, r: s + r)
    past = catalog.select(
        "product_id",
        "asin",
        F.coalesce(F.size("reviews"), F.lit(0)).cast("bigint").alias("past_reviews"),
        F.when(F.size(given) > 0, stars / F.size(given)).alias("past_mean_rating"),
    )
    products = past.join(recent, "asin", "left").withColumn("feed_reviews", F.coalesce("feed_reviews", F.lit(0)))

    def total(name: str):
        """The sum over all products, 1 where it is 0: an empty total has no shares."""
        return products.agg(F.greatest(F.sum(name), F.lit(1)).cast("decimal(19,0)")).scalar()

    now = F.col("feed_reviews").cast("decimal(19,0)") * total("past_reviews")
    before = F.col("past_reviews").cast("decimal(19,0)") * total("feed_reviews")
    trend = F.when(now > before, "rising").when(now < before, "falling").otherwise("steady")
    return products.select(
        "product_id",
        "asin",
        F.coalesce("weeks", F.array().cast("array<struct<week:date,reviews:bigint,mean_rating:double>>")).alias("weeks"),
        "feed_reviews",
        "feed_mean_rating",
        "past_reviews",
        "past_mean_rating",
        trend.alias("trend"),
    )


def reviews_as_of(events: DataFrame, catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """Every event with its product's attributes as they stood when it was posted.

    A product's versions are numbered in order of time, so the one in force is
    the highest number so far.  It is found day by day: the highest of earlier
    days comes from one row per product and day, and only the events and
    changes of a single day are put in order together.
    """
    versions = product_versions(catalog, changes)
    undated = versions.where("valid_from IS NULL").groupBy("product_id").agg(F.max("version").alias("first_version"))
    only_changed = known_changes(changes).join(catalog, "product_id", "left_anti")
    owners = (
        catalog.select("asin", "product_id", F.lit(0).alias("choice"))
        .unionByName(only_changed.select("asin", "product_id", F.lit(1).alias("choice")))
        .groupBy("asin")
        .agg(F.min(F.struct("choice", "product_id"))["product_id"].alias("product_id"))
        .join(undated, "product_id", "left")
    )
    posted = events.select("event_id", "asin", "customer_id", "rating", "posted_at").join(owners, "asin", "left")
    moments = posted.select("*", F.lit(None).cast("int").alias("version"), F.lit(True).alias("is_event")).unionByName(
        versions.where("valid_from IS NOT NULL").select(
            "product_id", F.col("valid_from").alias("posted_at"), "version", F.lit(False).alias("is_event")
        ),
        allowMissingColumns=True,
    ).withColumn("day", utc_date(F.col("posted_at")))
    days = Window.partitionBy("product_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        moments.where("product_id IS NOT NULL AND day IS NOT NULL")
        .groupBy("product_id", "day")
        .agg(F.max("version").alias("v"))
        .select("product_id", "day", F.max("v").over(days).alias("earlier"))
    )
    so_far = F.max("version").over(Window.partitionBy("product_id", "day").orderBy("posted_at"))
    numbered = (
        moments.join(earlier, ["product_id", "day"], "left")
        .withColumn("version", F.greatest(so_far, "earlier", "first_version"))
        .where("is_event")
    )
    return numbered.join(
        versions.select("product_id", "version", "title", "product_group", "salesrank"), ["product_id", "version"], "left"
    ).select(
        "event_id", "asin", "customer_id", "rating", "posted_at", "product_id", "version", "title", "product_group",
        "salesrank",
    )
