"""Review-feed jobs: each streams review_feed through the feed pipeline and reads its result.

Every job starts the pipeline on a new folder (or the one given), lets it
consume every file present, and returns the table it asked for.  A job given
the folder and checkpoint of an earlier run resumes where that run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalogkit.operators import feed as FD
from catalogkit.sources.tables import fresh_folder, read_table, stream_source, write_result
from catalogkit.streaming import feed as S


def _run(
    spark: SparkSession,
    root: str,
    outputs,
    folder: str | None,
    checkpoint: str | None,
) -> str:
    folder = folder or fresh_folder(spark, "feed")
    checkpoint = checkpoint or folder.rstrip("/") + "/_checkpoint"
    catalog = read_table(spark, root, "product_catalog")
    S.start_feed_pipeline(
        spark, stream_source(spark, root, "review_feed"), folder, catalog, checkpoint, outputs
    ).awaitTermination()
    return folder


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_catalog")


def feed_dedup_job(
    spark: SparkSession, root: str, folder: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Distinct events, written as a table once every file has been streamed."""
    folder = _run(spark, root, ("events",), folder, checkpoint)
    return write_result(spark, S.read_events(spark, folder), "distinct-events", f"{folder}/distinct_events")


def feed_quarantine_job(
    spark: SparkSession, root: str, folder: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    return S.read_quarantine(spark, _run(spark, root, ("quarantine",), folder, checkpoint))


def feed_daily_counts_job(
    spark: SparkSession, root: str, folder: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Per (asin, day) counts; days still open when the input ends are emitted at the end."""
    folder = _run(spark, root, ("daily",), folder, checkpoint)
    S.emit_final_days(spark, folder)
    return S.read_daily_final(spark, folder)


def feed_hourly_trending_job(
    spark: SparkSession,
    root: str,
    folder: str | None = None,
    checkpoint: str | None = None,
    n: int = 10,
) -> DataFrame:
    return FD.top_per_hour(S.read_hourly(spark, _run(spark, root, ("hourly",), folder, checkpoint)), n)


def feed_running_ratings_job(
    spark: SparkSession, root: str, folder: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    return S.read_ratings(spark, _run(spark, root, ("ratings",), folder, checkpoint))


def feed_merge_into_catalog_job(
    spark: SparkSession, root: str, folder: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """The catalog table with the valid reviews of every micro-batch merged into it."""
    folder = _run(spark, root, ("reviews",), folder, checkpoint)
    return S.publish_catalog(spark, folder, _catalog(spark, root))


def feed_late_arrivals_job(
    spark: SparkSession, root: str, folder: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    return FD.late_arrivals(S.read_events(spark, _run(spark, root, ("events",), folder, checkpoint)))


def feed_customer_sessions_job(
    spark: SparkSession, root: str, folder: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    events = S.read_events(spark, _run(spark, root, ("events",), folder, checkpoint))
    return FD.customer_sessions(events)


def feed_unknown_products_job(spark: SparkSession, root: str) -> DataFrame:
    events = FD.earliest_copies(read_table(spark, root, "review_feed"))
    return FD.unknown_products(events, _catalog(spark, root))


def feed_new_customers_job(spark: SparkSession, root: str) -> DataFrame:
    catalog = _catalog(spark, root)
    events = FD.earliest_copies(read_table(spark, root, "review_feed"))
    return FD.new_customers(FD.valid_events(events, catalog), catalog)


# Reference SQL (DuckDB).

_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

_DISTINCT = """
ev AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS rn FROM review_feed
  ) WHERE rn = 1
)
"""

VALID_EVENTS_SQL = (
    _DISTINCT
    + f""",
rs AS (
  SELECT ev.*, CASE
    WHEN customer_id IS NULL OR trim(customer_id, {_WS}) = '' THEN 'no_customer'
    WHEN rating IS NULL OR rating < 1 OR rating > 5 THEN 'bad_rating'
    WHEN helpful > votes THEN 'helpful_over_votes'
    WHEN asin NOT IN (SELECT asin FROM product_catalog) THEN 'unknown_product'
  END AS reason
  FROM ev
),
valid AS (SELECT * EXCLUDE (reason) FROM rs WHERE reason IS NULL)
"""
)

FEED_DEDUP_SQL = "WITH " + _DISTINCT + "SELECT * FROM ev"

FEED_QUARANTINE_SQL = (
    "WITH " + VALID_EVENTS_SQL + "SELECT event_id, asin, customer_id, received_at, reason FROM rs "
    "WHERE reason IS NOT NULL"
)

FEED_DAILY_COUNTS_SQL = (
    "WITH "
    + _DISTINCT
    + """,
c AS (
  SELECT asin, CAST(posted_at AS DATE) AS day, rating FROM ev
  WHERE received_at < CAST(CAST(posted_at AS DATE) AS TIMESTAMP) + INTERVAL 72 HOUR
)
SELECT asin, day, count(*) AS reviews, count(*) FILTER (WHERE rating BETWEEN 1 AND 5) AS rated,
       avg(rating) FILTER (WHERE rating BETWEEN 1 AND 5) AS mean_rating
FROM c GROUP BY asin, day
"""
)

FEED_HOURLY_TRENDING_SQL = (
    "WITH "
    + _DISTINCT
    + """,
c AS (
  SELECT date_trunc('hour', posted_at) AS hour, asin, count(*) AS reviews FROM ev
  WHERE received_at < date_trunc('hour', posted_at) + INTERVAL 3 HOUR
  GROUP BY 1, 2
),
r AS (
  SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY reviews DESC, asin) AS INTEGER) AS rank,
         asin, reviews FROM c
)
SELECT * FROM r WHERE rank <= 10
"""
)

FEED_RUNNING_RATINGS_SQL = (
    "WITH "
    + VALID_EVENTS_SQL
    + """
SELECT asin, count(*) AS reviews, CAST(sum(rating) AS BIGINT) AS rating_sum,
       sum(rating) / count(*) AS mean_rating, max(posted_at) AS last_posted_at
FROM valid GROUP BY asin
"""
)

FEED_LATE_ARRIVALS_SQL = (
    "WITH "
    + _DISTINCT
    + """
SELECT event_id, asin, posted_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(posted_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM ev WHERE epoch_us(received_at) - epoch_us(posted_at) > 3600000000
"""
)

FEED_CUSTOMER_SESSIONS_SQL = (
    "WITH "
    + _DISTINCT
    + f""",
c AS (
  SELECT trim(customer_id, {_WS}) AS customer_id, asin, posted_at FROM ev
  WHERE customer_id IS NOT NULL AND trim(customer_id, {_WS}) <> '' AND posted_at IS NOT NULL
),
g AS (
  SELECT *, CASE WHEN epoch_us(posted_at) - epoch_us(lag(posted_at) OVER w) > 1800000000 THEN 1 ELSE 0 END
            AS brk
  FROM c WINDOW w AS (PARTITION BY customer_id ORDER BY posted_at)
),
s AS (SELECT *, sum(brk) OVER (PARTITION BY customer_id ORDER BY posted_at
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT customer_id, min(posted_at) AS session_start, max(posted_at) AS session_end,
       count(*) AS events, count(DISTINCT asin) AS products
FROM s GROUP BY customer_id, sid
"""
)

FEED_UNKNOWN_PRODUCTS_SQL = (
    "WITH "
    + _DISTINCT
    + f"""
SELECT asin, count(*) AS events,
       count(DISTINCT CASE WHEN trim(customer_id, {_WS}) <> '' THEN trim(customer_id, {_WS}) END)
         AS customers,
       min(posted_at) AS first_posted_at, max(posted_at) AS last_posted_at
FROM ev WHERE asin NOT IN (SELECT asin FROM product_catalog) GROUP BY asin
"""
)

FEED_NEW_CUSTOMERS_SQL = (
    "WITH "
    + VALID_EVENTS_SQL
    + f""",
known AS (
  SELECT DISTINCT r.customer_id AS customer_id
  FROM (SELECT unnest(reviews) AS r FROM product_catalog) WHERE r.customer_id IS NOT NULL
)
SELECT trim(customer_id, {_WS}) AS customer_id, count(*) AS events, count(DISTINCT asin) AS products,
       min(posted_at) AS first_posted_at
FROM valid WHERE trim(customer_id, {_WS}) NOT IN (SELECT customer_id FROM known)
GROUP BY trim(customer_id, {_WS})
"""
)
