import datetime as dt
import os

import pytest
from catalogkit.plans import changes as J
from catalogkit.plans.search import search_title_job
from catalogkit.schema import CANONICAL_SCHEMA, CATALOG_CHANGES_SCHEMA
from catalogkit.sources.tables import read_table
from catalogkit.streaming.change_table import (
    compact_change_table,
    create_change_table,
    current_root,
    merge_into_change_table,
    read_change_table,
)
from tests.conftest import data_root
from tests.oracle import assert_same_rows, spark_rows

CASES = [
    (J.apply_catalog_changes_job, J.APPLY_CATALOG_CHANGES_SQL),
    (J.catalog_change_history_job, J.CATALOG_CHANGE_HISTORY_SQL),
    (J.salesrank_movers_job, J.SALESRANK_MOVERS_SQL),
    (J.catalog_changes_stream_merge_job, J.APPLY_CATALOG_CHANGES_SQL),
    (J.compact_change_table_job, J.COMPACT_CHANGE_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql):
    root = data_root("sf0.01")
    assert_same_rows(job(spark, root), sql, root)


def test_rerun_leaves_table_unchanged(spark, scratch_dir):
    root = data_root("sf0.01")
    table = os.path.join(scratch_dir, "catalog")
    create_change_table(spark, read_table(spark, root, "product_catalog"), table)
    first = spark_rows(J.apply_catalog_changes_job(spark, root, table))
    second = spark_rows(J.apply_catalog_changes_job(spark, root, table))
    assert first == second


# A catalog of two products and changes to them and to a third, made up for the tests.


def made_catalog(spark):
    rows = [(i, asin, f"title {i}", "Book", i, [], [], (1, 1, 5.0), [(dt.date(2001, 1, 1), "c", 5, 0, 0)])
            for i, asin in ((1, "A1"), (2, "A2"))]
    return spark.createDataFrame(rows, CANONICAL_SCHEMA)


def made_changes(spark, changes):
    """(change_id, product_id, asin, day) each; the title tells the change."""
    rows = []
    for change_id, product_id, asin, day in changes:
        at = dt.datetime(2006, 1, day)
        values = {"change_id": change_id, "product_id": product_id, "asin": asin, "change_type": "update",
                  "changed_at": at, "received_at": at, "title": f"river {change_id}"}
        rows.append(tuple(values.get(name) for name in CATALOG_CHANGES_SCHEMA.names))
    return spark.createDataFrame(rows, CATALOG_CHANGES_SCHEMA)


BATCHES = [
    [(10, 3, "OLD", 5), (11, 1, "OTHER", 5)],
    [(12, 3, "NEW", 9), (13, 2, "OTHER", 2)],
    [(14, 3, "LATE", 7), (11, 1, "OTHER", 5), (15, 1, "OTHER", 4)],
]


def test_searches_read_the_merged_table(spark, scratch_dir):
    create_change_table(spark, made_catalog(spark), scratch_dir)
    merge_into_change_table(spark, scratch_dir, made_changes(spark, BATCHES[0]))
    assert search_title_job(spark, current_root(spark, scratch_dir), "river").count() == 0
    compact_change_table(spark, scratch_dir)
    found = search_title_job(spark, current_root(spark, scratch_dir), "river")
    assert {r.title for r in found.collect()} == {"river 10", "river 11"}


def test_readers_pass_over_an_interrupted_compaction(spark, scratch_dir):
    create_change_table(spark, made_catalog(spark), scratch_dir)
    merge_into_change_table(spark, scratch_dir, made_changes(spark, BATCHES[0]))
    want = spark_rows(read_change_table(spark, scratch_dir))
    made_catalog(spark).write.parquet(f"{scratch_dir}/version=1/product_catalog.parquet")  # never completed
    assert spark_rows(read_change_table(spark, scratch_dir)) == want
    compact_change_table(spark, scratch_dir)
    assert current_root(spark, scratch_dir).endswith("version=2")
    assert spark_rows(read_change_table(spark, scratch_dir)) == want


def test_a_merge_reads_nothing_of_the_table(spark, scratch_dir):
    create_change_table(spark, made_catalog(spark), scratch_dir)
    os.rename(f"{scratch_dir}/version=0/product_catalog.parquet", f"{scratch_dir}/aside")
    merge_into_change_table(spark, scratch_dir, made_changes(spark, BATCHES[0]))
    assert os.listdir(f"{scratch_dir}/version=0/changes.parquet")


def images(products):
    return spark_rows(products.select("product_id", "title", "product_group", "salesrank", "similar_asins", "categories"))
