"""Stream the review feed into distinct events and the tables derived from them.

One foreachBatch pipeline reads review_feed with Structured Streaming's file
source.  Every table it writes is partitioned by the micro-batch id and
written with dynamic partition overwrite, and each batch computes only from
the input files of its batch and the tables' partitions of earlier batches.
A batch replayed after a stop therefore rewrites exactly its own partitions
with the same rows: nothing is lost and nothing is counted twice.

Copies of an event can differ, and the earliest can arrive last.  It then takes
the place of the copy counted before: every count gains the new copy and loses
the old one.

Tables under the pipeline folder:

    events/      distinct-event candidates; a row is written when an event is
                 first seen or an earlier copy of it arrives.  Readers keep each
                 event's earliest copy.
    quarantine/  events that broke a rule when the batch ended, with the first
                 they broke; no reason where an earlier copy broke none.
    ratings/     the figures of each product whose valid events changed in the
                 batch; the latest row of a product holds.
    reviews/     catalog review elements gained (1) and lost (-1) in the batch.
    catalog/     versions of product_catalog with all valid reviews up to a batch;
                 readers add those of later batches.
    daily/       per-batch (asin, day) changes from in-time events.
    daily_final/ (asin, day) counts of every day no more events can count for:
                 the stream's latest arrival has passed the end of the day plus
                 the allowance.  Partitioned by month; a month is rewritten
                 whole when one of its days becomes final.
    hourly/      per-batch (hour, asin) changes from in-time events.
    progress/    the latest received_at and the event ids' range of each batch.

Earlier events are read only within the id range of the batch, so that Spark
skips what lies outside where ids rise with time.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from catalogkit.functions.timeutil import MICROS_PER_HOUR, day_end, utc_date, utc_hour
from catalogkit.operators import feed as FD
from catalogkit.schema import CANONICAL_COLUMNS, REVIEW_FEED_SCHEMA
from catalogkit.sources.tables import read_table, work_root
from catalogkit.streaming.versions import exists, newest_version, write_version

OUTPUTS = ("events", "quarantine", "ratings", "reviews", "daily", "hourly")
DAILY_ALLOWANCE_HOURS = 48
HOURLY_ALLOWANCE_HOURS = 2

#: The columns of tables that may be read before they hold rows.
COLUMNS = {
    "events": "event_id bigint, asin string, customer_id string, rating int, votes int, helpful int, "
    "posted_at timestamp, received_at timestamp",
    "quarantine": "event_id bigint, asin string, customer_id string, received_at timestamp, reason string",
    "ratings": "asin string, reviews bigint, rating_sum bigint, last_posted_at timestamp",
    "reviews": "asin string, posted_at timestamp, event_id bigint, r struct<review_date:date,"
    "customer_id:string,rating:int,votes:int,helpful:int>, sign int",
    "daily_final": "asin string, day date, reviews bigint, rated bigint, mean_rating double",
    "hourly": "hour timestamp, asin string, reviews bigint",
}


def _path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}"


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame | None:
    """The table `name` of the pipeline folder, or None while it holds no rows yet."""
    path = _path(folder, name)
    if not exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _write(df: DataFrame, folder: str, name: str, batch_id: int) -> None:
    (
        df.withColumn("batch", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch")
        .parquet(_path(folder, name))
    )


def _or_empty(spark: SparkSession, folder: str, name: str) -> DataFrame:
    rows = _read(spark, folder, name)
    return rows if rows is not None else spark.createDataFrame([], f"{COLUMNS[name]}, batch bigint")


def _improved_events(spark: SparkSession, batch: DataFrame, batch_id: int, folder: str) -> DataFrame:
    """Events of the batch that are new or earlier than the copy known so far, which is `old`."""
    ends = spark.read.parquet(_path(folder, "progress")).where(F.col("batch") == F.lit(batch_id)).first()
    event_id = F.col("event_id")
    known = _or_empty(spark, folder, "events").where(
        (F.col("batch") < F.lit(batch_id)) & (event_id.between(ends["first_id"], ends["last_id"]) | event_id.isNull())
    )
    old = FD.earliest_copies(known).select(event_id.alias("_id"), F.struct(*FD.FEED_COLUMNS).alias("old"))
    earlier = F.col("received_at") < F.coalesce("old.received_at", F.lit("9999-12-31").cast("timestamp"))
    work_root(spark)
    return (
        FD.earliest_copies(batch)
        .join(old, event_id.eqNullSafe(F.col("_id")), "left")
        .where(F.col("old").isNull() | earlier)
        .drop("_id")
        .checkpoint(eager=True)
    )


def _gains_and_losses(improved: DataFrame) -> DataFrame:
    """Copies that now count (sign 1) and those whose place they take (sign -1).

    `altered` tells whether the two differ in more than their arrival.
    """
    content = [c for c in FD.FEED_COLUMNS if c not in ("event_id", "received_at")]
    alike = F.struct(*content).eqNullSafe(F.struct(*[F.col(f"old.{c}").alias(c) for c in content]))
    altered = (F.col("old").isNull() | ~alike).alias("altered")
    gained = improved.select(*FD.FEED_COLUMNS, F.lit(1).alias("sign"), altered)
    lost = improved.where(F.col("old").isNotNull()).select("old.*", F.lit(-1).alias("sign"), altered)
    return gained.unionByName(lost)


def process_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    folder: str,
    catalog: DataFrame,
    outputs=OUTPUTS,
) -> None:
    """Fold one micro-batch of raw feed rows into the pipeline's tables."""
    ends = batch.agg(
        F.max("received_at").alias("latest"), F.min("event_id").alias("first_id"), F.max("event_id").alias("last_id")
    )
    _write(ends, folder, "progress", batch_id)
    improved = _improved_events(spark, batch, batch_id, folder)
    _write(improved.select(*FD.FEED_COLUMNS), folder, "events", batch_id)
    changes = _gains_and_losses(improved)
    if "quarantine" in outputs:
        judged = FD.with_reason(improved, catalog).where(F.col("reason").isNotNull() | F.col("old").isNotNull())
        _write(judged.select("event_id", "asin", "customer_id", "received_at", "reason"), folder, "quarantine", batch_id)
    if "ratings" in outputs or "reviews" in outputs:
        valid = FD.valid_events(changes.where("altered"), catalog)
        if "ratings" in outputs:
            _update_ratings(spark, valid, batch_id, folder, catalog)
        if "reviews" in outputs:
            _write(FD.review_elements(valid, "sign"), folder, "reviews", batch_id)
    sign = F.col("sign")
    if "daily" in outputs:
        day = utc_date(F.col("posted_at"))
        good = F.col("rating").between(1, 5)
        increments = (
            FD.counted_in_time(changes, day, day_end(day), DAILY_ALLOWANCE_HOURS * MICROS_PER_HOUR)
            .groupBy("asin", F.col("window").alias("day"))
            .agg(
                F.sum(sign).alias("reviews"),
                F.sum(F.when(good, sign).otherwise(0)).alias("rated"),
                F.sum(F.when(good, sign * F.col("rating"))).cast("long").alias("rating_sum"),
            )
        )
        _write(increments, folder, "daily", batch_id)
        emit_final_days(spark, folder, batch_id)
    if "hourly" in outputs:
        hour = utc_hour(F.col("posted_at"))
        hour_end = F.timestamp_micros(F.unix_micros(hour) + F.lit(MICROS_PER_HOUR))
        increments = (
            FD.counted_in_time(changes, hour, hour_end, HOURLY_ALLOWANCE_HOURS * MICROS_PER_HOUR)
            .groupBy(F.col("window").alias("hour"), "asin")
            .agg(F.sum(sign).alias("reviews"))
        )
        _write(increments, folder, "hourly", batch_id)


def _latest_ratings(rows: DataFrame) -> DataFrame:
    figures = ["reviews", "rating_sum", "last_posted_at"]
    return rows.groupBy("asin").agg(F.max_by(F.struct(*figures), "batch").alias("r")).select("asin", "r.*")


def _update_ratings(
    spark: SparkSession, valid: DataFrame, batch_id: int, folder: str, catalog: DataFrame
) -> None:
    """Write the new figures of each product that gained or lost valid events.

    Gains are added to the product's last figures.  A product that lost an
    event is counted anew from the events table, as its latest posting may have
    been the lost one.
    """
    sign = F.col("sign")
    changed = valid.groupBy("asin").agg(
        F.count("*").alias("_n"), F.sum(F.col("rating").cast("long")).alias("_sum"),
        F.max("posted_at").alias("_last"), (F.min(sign) < 0).alias("lost"),
    ).checkpoint(eager=True)
    before = _latest_ratings(_or_empty(spark, folder, "ratings").where(F.col("batch") < F.lit(batch_id)))
    rows = changed.where("not lost").join(before, "asin", "left").select(
        "asin",
        (F.coalesce("reviews", F.lit(0)) + F.col("_n")).alias("reviews"),
        (F.coalesce("rating_sum", F.lit(0)) + F.col("_sum")).alias("rating_sum"),
        F.greatest("last_posted_at", "_last").alias("last_posted_at"),
    )
    lost = changed.where("lost").select("asin")
    if not lost.isEmpty():
        events = FD.earliest_copies(_or_empty(spark, folder, "events").where(F.col("batch") <= F.lit(batch_id)))
        counted = FD.running_ratings(FD.valid_events(events.join(lost, "asin", "left_semi"), catalog))
        rows = rows.unionByName(
            lost.join(counted.drop("mean_rating"), "asin", "left").fillna(0, ["reviews", "rating_sum"])
        )
    _write(rows, folder, "ratings", batch_id)


def _standing(reviews: DataFrame) -> DataFrame:
    """Review elements gained and not lost again."""
    return reviews.groupBy("asin", "posted_at", "event_id", "r").agg(F.sum("sign").alias("n")).where("n > 0").drop("n")


def _daily_totals(spark: SparkSession, folder: str, upto_batch: int | None = None) -> DataFrame:
    rows = spark.read.parquet(_path(folder, "daily"))
    if upto_batch is not None:
        rows = rows.where(F.col("batch") <= F.lit(upto_batch))
    return rows.groupBy("asin", "day").agg(
        F.sum("reviews").alias("reviews"),
        F.sum("rated").alias("rated"),
        F.try_divide(F.sum("rating_sum"), F.sum("rated")).alias("mean_rating"),
    )


def emit_final_days(spark: SparkSession, folder: str, batch_id: int | None = None) -> None:
    """Write the counts of every day that can no longer change into `daily_final`.

    A day is final once the latest arrival seen passes its end plus the
    allowance.  With `batch_id` None (the input has ended) every day is final.
    Days are rewritten whole, so emitting one again gives the same rows.
    """
    if _read(spark, folder, "daily") is None:
        return
    totals = _daily_totals(spark, folder, batch_id).withColumn("month", F.trunc("day", "month"))
    if batch_id is not None:
        latest = (
            spark.read.parquet(_path(folder, "progress"))
            .where(F.col("batch") <= F.lit(batch_id))
            .agg(F.max("latest"))
            .first()[0]
        )
        if latest is None:
            return
        final = F.unix_micros(day_end(F.col("day"))) + F.lit(
            DAILY_ALLOWANCE_HOURS * MICROS_PER_HOUR
        ) <= F.unix_micros(F.lit(latest).cast("timestamp"))
        touched = (
            spark.read.parquet(_path(folder, "daily"))
            .where(F.col("batch") == F.lit(batch_id))
            .select(F.trunc("day", "month").alias("month"))
        )
        totals = totals.where(final)
        emitted = _read(spark, folder, "daily_final")
        if emitted is not None:
            new_days = totals.select("day").distinct().join(
                emitted.select("day").distinct(), "day", "left_anti"
            )
            months = new_days.select(F.trunc("day", "month").alias("month")).unionByName(touched)
        else:
            months = totals.select("month")
        totals = totals.join(months.distinct(), "month", "left_semi")
    # Whole months are rewritten, each with every final day it holds.
    (
        totals.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(_path(folder, "daily_final"))
    )


def start_feed_pipeline(
    spark: SparkSession,
    source: str,
    folder: str,
    catalog: DataFrame,
    checkpoint: str,
    outputs=OUTPUTS,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    publish_every: int = 100,
) -> StreamingQuery:
    """Start the pipeline over the review_feed files under `source`.

    With the `reviews` output, the merged catalog is published every
    `publish_every` batches.
    """
    reader = spark.readStream.schema(REVIEW_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def run(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch.sparkSession, batch, batch_id, folder, catalog, outputs)
        if "reviews" in outputs and (batch_id + 1) % publish_every == 0:
            publish_catalog(batch.sparkSession, folder, catalog)

    writer = stream.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# Readers of the pipeline's tables.


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events: each event's earliest copy."""
    return FD.earliest_copies(_or_empty(spark, folder, "events"))


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    rest = ["asin", "customer_id", "received_at", "reason"]
    return (
        _or_empty(spark, folder, "quarantine").groupBy("event_id")
        .agg(F.max_by(F.struct(*rest), F.col("batch")).alias("q"))
        .where("q.reason is not null")
        .select("event_id", "q.*")
    )


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return _latest_ratings(_or_empty(spark, folder, "ratings")).where("reviews > 0").select(
        "asin", "reviews", "rating_sum", (F.col("rating_sum") / F.col("reviews")).alias("mean_rating"), "last_posted_at"
    )


def read_merged_catalog(spark: SparkSession, folder: str, catalog: DataFrame) -> DataFrame:
    """The catalog with all valid reviews so far.

    Products reviewed since the last published version are made anew from the
    original `catalog` and all their reviews; the others are read as published.
    """
    reviews, version = _or_empty(spark, folder, "reviews"), newest_version(spark, _path(folder, "catalog"))
    if version is None:
        return FD.merge_reviews(catalog, _standing(reviews))
    upto = read_table(spark, version, "merged").first()["batch"]
    recent = reviews.where(F.col("batch") > F.lit(upto)).select("asin").distinct()
    published = read_table(spark, version, "product_catalog").join(recent, "asin", "left_anti")
    anew = FD.merge_reviews(
        catalog.join(recent, "asin", "left_semi"), _standing(reviews.join(recent, "asin", "left_semi"))
    )
    return published.select(*CANONICAL_COLUMNS).unionByName(anew)


def publish_catalog(spark: SparkSession, folder: str, catalog: DataFrame) -> DataFrame:
    """Write the merged catalog as a new version, a plain product_catalog table, and return it.

    `newest_version` of the pipeline's catalog folder names the folder in which
    other jobs find it.  Without new batches the last version stands.
    """
    path = _path(folder, "catalog")
    latest = _read(spark, folder, "progress")
    upto = latest.agg(F.max("batch")).first()[0] if latest is not None else -1
    version = newest_version(spark, path)
    if version is None or read_table(spark, version, "merged").first()["batch"] < upto:
        merged = spark.createDataFrame([(upto,)], "batch long")
        write_version(spark, path, {"product_catalog": read_merged_catalog(spark, folder, catalog), "merged": merged})
    return read_table(spark, newest_version(spark, path), "product_catalog")


def read_daily_final(spark: SparkSession, folder: str) -> DataFrame:
    return _or_empty(spark, folder, "daily_final").where("reviews > 0").select(
        "asin", "day", "reviews", "rated", "mean_rating"
    )


def read_hourly(spark: SparkSession, folder: str) -> DataFrame:
    rows = _or_empty(spark, folder, "hourly")
    return rows.groupBy("hour", "asin").agg(F.sum("reviews").alias("reviews")).where("reviews > 0")
