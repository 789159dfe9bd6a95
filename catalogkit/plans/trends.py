"""Jobs that set the review feed against the catalog, with reference SQL for each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalogkit.operators import trends as T
from catalogkit.operators.feed import earliest_copies, valid_events
from catalogkit.plans.feed import VALID_EVENTS_SQL
from catalogkit.sources.tables import read_table


def _valid_events(spark: SparkSession, root: str) -> DataFrame:
    return valid_events(
        earliest_copies(read_table(spark, root, "review_feed")), read_table(spark, root, "product_catalog")
    )


def top_rated_by_category_job(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return T.top_rated_by_category(read_table(spark, root, "product_catalog"), n)


def reviewer_retention_job(spark: SparkSession, root: str) -> DataFrame:
    return T.reviewer_retention(read_table(spark, root, "product_catalog"), _valid_events(spark, root))


def feed_product_trends_job(spark: SparkSession, root: str) -> DataFrame:
    return T.product_trends(read_table(spark, root, "product_catalog"), _valid_events(spark, root))


def feed_reviews_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    return T.reviews_as_of(
        earliest_copies(read_table(spark, root, "review_feed")),
        read_table(spark, root, "product_catalog"),
        read_table(spark, root, "catalog_changes"),
    )


TOP_RATED_BY_CATEGORY_SQL = """
WITH rated AS (
  SELECT product_id, asin, title, categories,
         len(list_filter(reviews, lambda r: r.rating IS NOT NULL)) AS ratings,
         list_sum(list_transform(reviews, lambda r: r.rating)) AS rating_sum
  FROM product_catalog
),
held AS (
  SELECT DISTINCT product_id, c.category_id AS category_id
  FROM (SELECT product_id, unnest(categories) AS c FROM product_catalog)
),
ranked AS (
  SELECT category_id, product_id, asin, title, ratings, (rating_sum + 30) / (ratings + 10) AS score,
         row_number() OVER (PARTITION BY category_id
                            ORDER BY (rating_sum + 30) / (ratings + 10) DESC, ratings DESC, product_id) AS rank
  FROM held JOIN rated USING (product_id) WHERE ratings > 0 AND category_id IS NOT NULL
)
SELECT category_id, rank, product_id, asin, title, ratings, score FROM ranked WHERE rank <= 10
"""

REVIEWER_RETENTION_SQL = (
    "WITH "
    + VALID_EVENTS_SQL
    + r""",
written AS (
  SELECT r.customer_id AS customer_id, r.review_date AS day
  FROM (SELECT unnest(reviews) AS r FROM product_catalog)
  UNION ALL SELECT customer_id, CAST(posted_at AS DATE) FROM valid
),
active AS (
  SELECT DISTINCT regexp_replace(customer_id, '^\s+|\s+$', '', 'g') AS customer, date_trunc('month', day) AS month
  FROM written WHERE day IS NOT NULL
),
cohorts AS (SELECT customer, min(month) AS cohort FROM active WHERE customer <> '' GROUP BY customer),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort, date_diff('month', cohort, month) AS months_later, cohort_size,
       count(*) AS customers, count(*) / cohort_size AS retention
FROM active JOIN cohorts USING (customer) JOIN sizes USING (cohort)
GROUP BY cohort, month, cohort_size
"""
)

FEED_PRODUCT_TRENDS_SQL = (
    "WITH "
    + VALID_EVENTS_SQL
    + """,
weekly AS (
  SELECT asin, CAST(date_trunc('week', posted_at) AS DATE) AS week, count(*) AS reviews, avg(rating) AS mean_rating
  FROM valid GROUP BY 1, 2
),
listed AS (
  SELECT asin, list({'week': week, 'reviews': reviews, 'mean_rating': mean_rating} ORDER BY week) AS weeks
  FROM weekly GROUP BY asin
),
fed AS (SELECT asin, count(*) AS feed_reviews, avg(rating) AS feed_mean_rating FROM valid GROUP BY asin),
products AS (
  SELECT product_id, asin, coalesce(weeks, []) AS weeks, coalesce(feed_reviews, 0) AS feed_reviews,
         feed_mean_rating, coalesce(len(reviews), 0) AS past_reviews,
         list_avg(list_transform(reviews, lambda r: r.rating)) AS past_mean_rating
  FROM product_catalog LEFT JOIN listed USING (asin) LEFT JOIN fed USING (asin)
),
totals AS (SELECT greatest(sum(feed_reviews), 1) AS f, greatest(sum(past_reviews), 1) AS p FROM products)
SELECT products.*, CASE WHEN feed_reviews * p > past_reviews * f THEN 'rising'
                        WHEN feed_reviews * p < past_reviews * f THEN 'falling' ELSE 'steady' END AS trend
FROM products, totals
"""
)

FEED_REVIEWS_AS_OF_SQL = (
    "WITH "
    + VALID_EVENTS_SQL
    + """,
ch AS (SELECT DISTINCT * FROM catalog_changes WHERE change_type IN ('insert', 'update', 'discontinue')),
versions AS (
  SELECT product_id, 0 AS version, NULL AS valid_from, title, product_group, salesrank FROM product_catalog
  UNION ALL
  SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY changed_at, change_id), changed_at,
         CASE WHEN change_type <> 'discontinue' THEN title END,
         CASE WHEN change_type <> 'discontinue' THEN product_group END,
         CASE WHEN change_type <> 'discontinue' THEN salesrank END
  FROM ch
),
listed AS (SELECT asin, min(product_id) AS product_id FROM product_catalog GROUP BY asin),
added AS (
  SELECT asin, min(product_id) AS product_id FROM ch
  WHERE product_id NOT IN (SELECT product_id FROM product_catalog) GROUP BY asin
),
posted AS (
  SELECT ev.*, coalesce(listed.product_id, added.product_id) AS product_id
  FROM ev LEFT JOIN listed ON ev.asin = listed.asin LEFT JOIN added ON ev.asin = added.asin
),
reached AS (
  SELECT event_id, max(version) AS version
  FROM posted JOIN versions ON posted.product_id = versions.product_id
       AND (valid_from IS NULL OR valid_from <= posted_at)
  GROUP BY event_id
)
SELECT event_id, asin, customer_id, rating, posted_at, posted.product_id, reached.version, title, product_group,
       salesrank
FROM posted LEFT JOIN reached USING (event_id)
     LEFT JOIN versions ON versions.product_id = posted.product_id AND versions.version = reached.version
"""
)
