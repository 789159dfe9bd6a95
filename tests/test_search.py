import pytest

from catalogkit.plans import search as J
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (J.search_title_job, J.SEARCH_TITLE_SQL),
    (J.search_review_count_job, J.SEARCH_REVIEW_COUNT_SQL),
    (J.search_avg_rating_job, J.SEARCH_AVG_RATING_SQL),
    (J.search_category_job, J.SEARCH_CATEGORY_SQL),
    (J.search_review_rating_job, J.SEARCH_REVIEW_RATING_SQL),
    (J.search_customer_job, J.SEARCH_CUSTOMER_SQL),
    (J.explode_reviews_job, J.EXPLODE_REVIEWS_SQL),
    (J.explode_categories_job, J.EXPLODE_CATEGORIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql):
    root = data_root("sf0.01")
    assert_same_rows(job(spark, root), sql, root)
