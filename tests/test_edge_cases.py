"""Small hand-built inputs for the rules that the generated tables exercise only by chance.

All ids, ASINs and customers below are made up for the tests.
"""

import datetime as dt

import pytest
from catalogkit.operators import feed as FD
from catalogkit.operators import search as S
from catalogkit.schema import CANONICAL_SCHEMA, CATALOG_CHANGES_SCHEMA, REVIEW_FEED_SCHEMA

T0 = dt.datetime(2006, 3, 1, 10, 0, 0)


def _t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _catalog(spark):
    summary = (2, 2, 4.5)
    reviews = [(dt.date(2001, 1, 2), "C1", 5, 3, 1), (dt.date(2001, 1, 3), "C2", 4, 0, 0)]
    rows = [
        (1, "A000000001", "River Tides", "Book", 10, ["A000000002", "ZZZZZZZZZZ"],
         [(1, "Books"), (7, "General")], summary, reviews),
        (2, "A000000002", "ri%er 100\\ percent", "Music", -1, ["A000000001"],
         [(2, "Music"), (7, "General")], (0, 0, 0.0), []),
        (3, "A000000003", None, None, None, [], [], (None, None, None), []),
    ]
    return spark.createDataFrame(rows, CANONICAL_SCHEMA)


def test_title_search_ignores_case_and_keeps_wildcards(spark):
    products = _catalog(spark)
    assert {r.asin for r in S.search_title(products, "RIVER").collect()} == {"A000000001"}
    assert {r.asin for r in S.search_title(products, "ri_er").collect()} == {"A000000001", "A000000002"}
    assert {r.asin for r in S.search_title(products, "100\\ per").collect()} == {"A000000002"}
    assert S.search_title(products, "%").count() == 2


@pytest.mark.parametrize("op,value", [("=>", 3), ("; drop", 3), (">", "4 or 1=1"), (">", None)])
def test_comparisons_reject_bad_arguments(spark, op, value):
    with pytest.raises(ValueError):
        S.search_review_count(_catalog(spark), op, value)


def test_comparisons_use_typed_numbers(spark):
    products = _catalog(spark)
    assert {r.asin for r in S.search_avg_rating(products, ">", 4).collect()} == {"A000000001"}
    assert {r.asin for r in S.search_avg_rating(products, "=", "4.5").collect()} == {"A000000001"}
    assert S.search_review_count(products, "<>", 2).count() == 1


def _feed(spark, rows):
    return spark.createDataFrame(rows, REVIEW_FEED_SCHEMA)


def test_feed_rules_dedup_and_lateness(spark):
    products = _catalog(spark)
    rows = [
        (1, "A000000001", " C1 ", 5, 1, 0, _t(0), _t(5)),
        (1, "A000000001", " C1 ", 5, 1, 0, _t(0), _t(5)),        # exact copy
        (1, "A000000001", " C1 ", 5, 1, 0, _t(0), _t(60 * 24)),  # resent a day later
        (2, "A000000001", "   ", 4, 1, 0, _t(1), _t(2)),          # blank customer
        (3, "A000000001", "C3", 0, 1, 0, _t(2), _t(3)),           # rating out of range
        (4, "A000000001", "C4", 3, 1, 2, _t(3), _t(4)),           # helpful above votes
        (5, "NOPE000000", "C5", 3, 1, 0, _t(4), _t(5)),           # unknown product
        (6, "A000000002", "C6", None, 0, 0, _t(5), _t(60 * 24 * 3)),  # null rating, 3 days late
        (7, "A000000002", "C6", 2, 0, 0, _t(5), _t(65)),          # exactly an hour late
    ]
    events = FD.earliest_copies(_feed(spark, rows))
    assert events.count() == 7
    assert events.where("event_id = 1").first().received_at == _t(5)
    reasons = {r.event_id: r.reason for r in FD.quarantine(events, products).collect()}
    assert reasons == {2: "no_customer", 3: "bad_rating", 4: "helpful_over_votes",
                       5: "unknown_product", 6: "bad_rating"}
    late = {r.event_id: r.delay_seconds for r in FD.late_arrivals(events).collect()}
    assert late == {6: 3 * 24 * 3600 - 300}
    daily = {(r.asin, r.day): (r.reviews, r.rated) for r in FD.daily_counts(events).collect()}
    assert daily == {("A000000001", dt.date(2006, 3, 1)): (4, 3),
                     ("NOPE000000", dt.date(2006, 3, 1)): (1, 1),
                     ("A000000002", dt.date(2006, 3, 1)): (1, 1)}
    ratings = {r.asin: (r.reviews, r.rating_sum) for r in
               FD.running_ratings(FD.valid_events(events, products)).collect()}
    assert ratings == {"A000000001": (1, 5), "A000000002": (1, 2)}


def test_sessions_split_on_gaps_over_thirty_minutes_across_midnight(spark):
    base = dt.datetime(2006, 3, 1, 23, 40)
    minutes = [0, 30, 60, 91, 92]  # 23:40, 00:10 (next day), 00:40, 01:11, 01:12
    rows = [(i, f"A00000000{i % 2 + 1}", "C9", 4, 0, 0, base + dt.timedelta(minutes=m),
             base + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    rows.append((99, "A000000001", None, 4, 0, 0, base, base))
    sessions = sorted(
        (r.session_start, r.events, r.products)
        for r in FD.customer_sessions(_feed(spark, rows)).collect()
    )
    assert sessions == [(base, 3, 2), (base + dt.timedelta(minutes=91), 2, 2)]


def _changes(spark, rows):
    full = []
    for cid, pid, asin, kind, at, arrived, title, rank in rows:
        full.append((cid, pid, asin, kind, at, arrived, title, "Book", rank, ["A000000003"],
                     [(5, "Fiction")]))
    return spark.createDataFrame(full, CATALOG_CHANGES_SCHEMA)
