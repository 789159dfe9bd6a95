from pyspark.sql import functions as F
from catalogkit.operators import search as S
from catalogkit.plans.requests import run_search_requests_job
from tests.conftest import data_root

SEARCHES = {
    "search-title": lambda p, a1, a2: S.search_title(p, a1),
    "search-category": lambda p, a1, a2: S.search_category(p, a1),
    "search-customer": lambda p, a1, a2: S.search_customer(p, a1),
    "search-review-count": lambda p, a1, a2: S.search_review_count(p, a1, a2),
    "search-review-avg-rating": lambda p, a1, a2: S.search_avg_rating(p, a1, a2),
    "search-customer-rating": lambda p, a1, a2: S.search_review_rating(p, a1, a2),
}


def test_requests_never_become_sql(spark):
    root = data_root("sf0.001")
    rows = run_search_requests_job(spark, root)
    assert rows.where(F.col("status") == "error").count() > 0
    assert spark.catalog.tableExists("purchases")
