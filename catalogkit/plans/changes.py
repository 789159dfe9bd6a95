"""Change-feed jobs: merge, history, rank moves and the streaming merge, with reference SQL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogkit.operators import changes as CH
from catalogkit.operators.merge import latest_per_product
from catalogkit.schema import CATALOG_CHANGES_SCHEMA
from catalogkit.sources.dump import ingest_dump_with_source
from catalogkit.sources.tables import fresh_folder, read_table, stream_source, write_result
from catalogkit.streaming.change_table import (
    compact_change_table,
    create_change_table,
    merge_into_change_table,
    read_change_table,
)
from catalogkit.streaming.changes import start_change_merge


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_catalog")


def _changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_changes")


def apply_catalog_changes_job(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge catalog_changes into the change table `table` and return it.

    Without `table`, a new one is started from product_catalog in the work
    folder.  `current_root` gives the folder in which other jobs find the
    merged product_catalog.
    """
    if table is None:
        table = fresh_folder(spark, "catalog")
        create_change_table(spark, _catalog(spark, root), table, _changes(spark, root))
    else:
        merge_into_change_table(spark, table, _changes(spark, root))
        compact_change_table(spark, table)
    return read_change_table(spark, table)


def compact_change_table_job(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge catalog_changes into a change table, fold them into its next version and return that."""
    if table is None:
        table = fresh_folder(spark, "catalog")
        create_change_table(spark, _catalog(spark, root), table)
    merge_into_change_table(spark, table, _changes(spark, root))
    return compact_change_table(spark, table)


def catalog_change_history_job(
    spark: SparkSession, root: str, target: str | None = None
) -> DataFrame:
    """Write the version history (to `target`, or a new work folder) and return it."""
    history = CH.change_history(_catalog(spark, root), _changes(spark, root))
    return write_result(spark, history, "history", target)


def salesrank_movers_job(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return CH.salesrank_movers(_catalog(spark, root), _changes(spark, root), n)


def derive_catalog_changes_job(
    spark: SparkSession,
    root: str,
    target: str | None = None,
    first_id: int = 1,
    changed_at: dt.datetime | None = None,
) -> DataFrame:
    """Write what the dump changes in the catalog as change-feed rows; return what each changes.

    The table has the layout of catalog_changes, so that any copy of the
    catalog can merge it.  All rows bear the time `changed_at` (now, unless
    given) and ids from `first_id` on, which must lie above those of a feed
    that the rows are to join.
    """
    latest = latest_per_product(
        ingest_dump_with_source(read_table(spark, root, "dump_text")), ["file_id", "block_no"]
    )
    now = F.lit(changed_at or dt.datetime.now(dt.timezone.utc))
    rows = CH.catalog_differences(_catalog(spark, root), latest).select(
        "*",
        (F.monotonically_increasing_id() + first_id).alias("change_id"),
        now.alias("changed_at"),
        now.alias("received_at"),
    )
    written = write_result(spark, rows.select(*CATALOG_CHANGES_SCHEMA.names), "derived-changes", target)
    return written.drop("change_id", "changed_at", "received_at")


def catalog_changes_stream_merge_job(
    spark: SparkSession, root: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Stream catalog_changes into a change table until every file present is merged."""
    if table is None:
        table = fresh_folder(spark, "catalog")
        create_change_table(spark, _catalog(spark, root), table)
    checkpoint = checkpoint or fresh_folder(spark, "change-stream")
    query = start_change_merge(spark, stream_source(spark, root, "catalog_changes"), table, checkpoint)
    query.awaitTermination()
    compact_change_table(spark, table)
    return read_change_table(spark, table)


# Reference SQL (DuckDB).

_WINNERS = """
ch AS (SELECT DISTINCT * FROM catalog_changes WHERE change_type IN ('insert', 'update', 'discontinue')),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM ch
  ) WHERE rn = 1
)
"""

APPLY_CATALOG_CHANGES_SQL = (
    "WITH "
    + _WINNERS
    + """
SELECT coalesce(p.product_id, w.product_id) AS product_id, coalesce(p.asin, w.asin) AS asin,
       CASE WHEN w.product_id IS NULL THEN p.title WHEN w.change_type = 'discontinue' THEN NULL
            ELSE w.title END AS title,
       CASE WHEN w.product_id IS NULL THEN p.product_group WHEN w.change_type = 'discontinue' THEN NULL
            ELSE w.product_group END AS product_group,
       CASE WHEN w.product_id IS NULL THEN p.salesrank WHEN w.change_type = 'discontinue' THEN NULL
            ELSE w.salesrank END AS salesrank,
       CASE WHEN w.product_id IS NULL THEN p.similar_asins WHEN w.change_type = 'discontinue' THEN []
            ELSE coalesce(w.similar_asins, []) END AS similar_asins,
       CASE WHEN w.product_id IS NULL THEN p.categories WHEN w.change_type = 'discontinue' THEN []
            ELSE coalesce(w.categories, []) END AS categories,
       CASE WHEN p.product_id IS NULL
            THEN {'total': NULL::INTEGER, 'downloaded': NULL::INTEGER, 'avg_rating': NULL::DOUBLE}
            ELSE p.reviews_summary END AS reviews_summary,
       coalesce(p.reviews, []) AS reviews
FROM product_catalog p FULL OUTER JOIN w ON p.product_id = w.product_id
"""
)

COMPACT_CHANGE_TABLE_SQL = APPLY_CATALOG_CHANGES_SQL.replace(
    "coalesce(p.reviews, []) AS reviews", "coalesce(p.reviews, []) AS reviews, w.changed_at, w.change_id"
)

CATALOG_CHANGE_HISTORY_SQL = """
WITH ch AS (SELECT DISTINCT * FROM catalog_changes WHERE change_type IN ('insert', 'update', 'discontinue')),
v AS (
  SELECT product_id, 0 AS version, NULL::BIGINT AS change_id, 'snapshot' AS change_type,
         NULL::TIMESTAMP AS valid_from, title, salesrank
  FROM product_catalog
  UNION ALL
  SELECT product_id,
         row_number() OVER (PARTITION BY product_id ORDER BY changed_at, change_id) AS version,
         change_id, change_type, changed_at AS valid_from,
         CASE WHEN change_type = 'discontinue' THEN NULL ELSE title END,
         CASE WHEN change_type = 'discontinue' THEN NULL ELSE salesrank END
  FROM ch
)
SELECT product_id, CAST(version AS INTEGER) AS version, change_id, change_type, valid_from,
       lead(valid_from) OVER (PARTITION BY product_id ORDER BY version) AS valid_to,
       lead(version) OVER (PARTITION BY product_id ORDER BY version) IS NULL AS current,
       title, salesrank
FROM v
"""

SALESRANK_MOVERS_SQL = (
    "WITH "
    + _WINNERS
    + """,
after AS (
  SELECT p.product_id, p.asin, p.salesrank AS old_rank,
         CASE WHEN w.product_id IS NULL THEN p.salesrank WHEN w.change_type = 'discontinue' THEN NULL
              ELSE w.salesrank END AS new_rank
  FROM product_catalog p LEFT JOIN w ON p.product_id = w.product_id
),
m AS (
  SELECT product_id, asin, old_rank, new_rank, new_rank - old_rank AS change FROM after
  WHERE old_rank >= 1 AND new_rank >= 1
),
r AS (
  SELECT CAST(row_number() OVER (ORDER BY abs(change) DESC, product_id ASC) AS INTEGER) AS rank, *
  FROM m
)
SELECT rank, product_id, asin, old_rank, new_rank, change FROM r WHERE rank <= 100
"""
)
