import os

import duckdb

from catalogkit.plans import approx as J
from tests.conftest import data_root


def _duck(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("product_catalog", "review_feed"):
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name + '.parquet')}')"
        )
    return con.execute(sql).fetchall()


DISTINCT = """
ev AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY event_id
       ORDER BY received_at) AS rn FROM review_feed) WHERE rn = 1)
"""


def test_distinct_reviewers_within_five_percent(spark):
    root = data_root("sf0.01")
    exact = dict(_duck(root, """
        SELECT g.product_group, coalesce(c.n, 0) FROM
        (SELECT DISTINCT product_group FROM product_catalog WHERE product_group IS NOT NULL) g
        LEFT JOIN (SELECT product_group, count(DISTINCT r.customer_id) AS n FROM
                   (SELECT product_group, unnest(reviews) AS r FROM product_catalog)
                   GROUP BY product_group) c ON c.product_group = g.product_group"""))
    got = {r.product_group: r.approx_reviewers for r in J.approx_distinct_reviewers_by_group_job(spark, root).collect()}
    assert set(got) == set(exact)
    for g, n in exact.items():
        assert abs(got[g] - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark):
    root = data_root("sf0.01")
    rows = _duck(root, """SELECT product_group, list(salesrank ORDER BY salesrank) FROM product_catalog
                          WHERE product_group IS NOT NULL AND salesrank >= 1 GROUP BY product_group""")
    values = dict(rows)
    got = {r.product_group: r for r in J.approx_salesrank_quantiles_job(spark, root).collect()}
    assert set(got) == set(values)
    for g, ranks in values.items():
        n = len(ranks)
        assert got[g].n == n
        for q, v in ((0.5, got[g].p50), (0.9, got[g].p90), (0.99, got[g].p99)):
            positions = [i + 1 for i, x in enumerate(ranks) if x == v]
            assert positions and min(abs(p - q * n) for p in positions) <= 0.01 * n + 1


def test_heavy_hitters_and_their_counts(spark):
    root = data_root("sf0.01")
    counts = dict(_duck(root, "WITH " + DISTINCT + "SELECT asin, count(*) FROM ev GROUP BY asin"))
    total = sum(counts.values())
    got = {r.asin: r.approx_events for r in J.approx_top_feed_products_job(spark, root).collect()}
    for asin, n in counts.items():
        if n >= 0.01 * total:
            assert asin in got
        if n < 0.008 * total:
            assert asin not in got
    for asin, est in got.items():
        assert abs(est - counts[asin]) <= 0.02 * counts[asin]


def test_daily_customers_within_two_percent(spark):
    root = data_root("sf0.01")
    ws = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"
    exact = {d: (e, c) for d, e, c in _duck(root, "WITH " + DISTINCT + f"""
        SELECT CAST(posted_at AS DATE), count(*), count(DISTINCT trim(customer_id, {ws})) FROM ev
        WHERE trim(customer_id, {ws}) <> '' GROUP BY 1""")}
    got = {r.day: r for r in J.approx_daily_distinct_customers_job(spark, root).collect()}
    assert set(got) == set(exact)
    for d, (events, customers) in exact.items():
        assert got[d].events == events
        assert abs(got[d].approx_customers - customers) <= 0.02 * customers
