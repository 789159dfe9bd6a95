"""Run a log of command-line requests against the catalog in a few set-based jobs.

Each request names a command and up to two text arguments.  Requests are
validated with column expressions, never turned into SQL text, and grouped by
command, so the whole log runs as a handful of Spark jobs instead of one job
per request:

* comparisons (review count, average rating, review rating) are answered from
  a histogram of the catalog per compared value, joined to the requests;
* customer searches join the requests to per-customer review counts;
* text searches (title, category) match every request's pattern against the
  catalog's distinct titles or category nodes in one join whose request side
  is broadcast after its size is checked; larger logs run in slices;
* recommendations run the recommender for all requested customers at once.

Every command reports `ok` with its row count, or `error` with a null count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogkit.functions.compare import OPERATORS
from catalogkit.operators import recommend as R

COMMANDS = (
    "search-title",
    "search-category",
    "search-customer",
    "recommend-customer",
    "search-review-count",
    "search-review-avg-rating",
    "search-customer-rating",
)
TEXT_COMMANDS = ("search-title", "search-category", "search-customer", "recommend-customer")
INTEGER_COMMANDS = ("search-review-count",)
NUMBER_COMMANDS = ("search-review-avg-rating", "search-customer-rating")

# Above this many text searches, patterns are matched in slices of this size.
MAX_BROADCAST_PATTERNS = 10_000

_INTEGER = r"^\s*[+-]?\d+\s*$"
_DECIMAL = r"^\s*[+-]?(?:\d+(?:\.\d*)?|\.\d+)\s*$"


def validated(requests: DataFrame) -> DataFrame:
    """request_id, command, arg1, arg2, valid, value (the parsed number, if any)."""
    cmd = F.col("command")
    a1, a2 = F.col("arg1"), F.col("arg2")
    op_ok = a1.isin(*OPERATORS)
    int_ok = a2.rlike(_INTEGER)
    num_ok = a2.rlike(_DECIMAL)
    valid = (
        F.when(cmd.isin(*TEXT_COMMANDS), a1.isNotNull())
        .when(cmd.isin(*INTEGER_COMMANDS), a1.isNotNull() & a2.isNotNull() & op_ok & int_ok)
        .when(cmd.isin(*NUMBER_COMMANDS), a1.isNotNull() & a2.isNotNull() & op_ok & num_ok)
        .otherwise(F.lit(False))
    )
    value = F.when(
        cmd.isin(*INTEGER_COMMANDS), F.trim(a2).try_cast("decimal(38,0)").cast("double")
    ).when(cmd.isin(*NUMBER_COMMANDS), F.trim(a2).try_cast("double"))
    return requests.select(
        "request_id", "command", "arg1", "arg2", F.coalesce(valid, F.lit(False)).alias("valid"),
        value.alias("value"),
    )


def _holds(column: Column, op: Column, value: Column) -> Column:
    """`column <op> value` for an operator given as data."""
    expr = None
    for name, fn in OPERATORS.items():
        expr = (F.when(op == name, fn(column, value))) if expr is None else expr.when(
            op == name, fn(column, value)
        )
    return F.coalesce(expr, F.lit(False))


def _histogram_counts(reqs: DataFrame, histogram: DataFrame) -> DataFrame:
    """request_id, row_count: sums of histogram counts whose key satisfies each request."""
    matched = reqs.join(
        histogram,
        _holds(histogram["key"].cast("double"), reqs["arg1"], reqs["value"]),
        "left",
    )
    return matched.groupBy("request_id").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"))


def _pattern(text: Column) -> Column:
    return F.lower(F.concat(F.lit("%"), F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("%")))


def _text_counts(reqs: DataFrame, candidates: DataFrame, text_col: str) -> DataFrame:
    """request_id, row_count: candidate rows whose lower-cased text is LIKE each request's pattern."""
    pats = reqs.select("request_id", _pattern(F.col("arg1")).alias("pattern"))
    lowered = candidates.select(F.lower(F.col(text_col)).alias("t"))
    n = pats.count()
    if n <= MAX_BROADCAST_PATTERNS:
        slices = [pats]
    else:
        k = -(-n // MAX_BROADCAST_PATTERNS)
        keyed = pats.withColumn("_slice", F.pmod(F.xxhash64("request_id"), F.lit(k)))
        slices = [keyed.where(F.col("_slice") == i).drop("_slice") for i in range(k)]
    parts = []
    for part in slices:
        # The request side holds at most MAX_BROADCAST_PATTERNS rows.
        hits = lowered.join(F.broadcast(part), F.like(F.col("t"), F.col("pattern")))
        parts.append(hits.groupBy("request_id").agg(F.count("*").alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return pats.select("request_id").join(out, "request_id", "left").select(
        "request_id", F.coalesce("row_count", F.lit(0)).alias("row_count")
    )


def run_requests(products: DataFrame, requests: DataFrame) -> DataFrame:
    """request_id, command, status, row_count for every logged request."""
    spark = products.sparkSession
    products.createOrReplaceTempView("purchases")
    checked = validated(requests)
    ok = checked.where("valid")

    def of(command: str) -> DataFrame:
        return ok.where(F.col("command") == command)

    titles = spark.sql("SELECT DISTINCT asin, title FROM purchases WHERE title IS NOT NULL")
    nodes = spark.sql(
        "SELECT DISTINCT product_id, title, c.category_id, c.category_name "
        "FROM purchases LATERAL VIEW explode(categories) AS c WHERE c.category_name IS NOT NULL"
    )
    totals = spark.sql(
        "SELECT reviews_summary.total AS key, count(*) AS n FROM purchases "
        "WHERE reviews_summary.total IS NOT NULL GROUP BY reviews_summary.total"
    )
    averages = spark.sql(
        "SELECT reviews_summary.avg_rating AS key, count(*) AS n FROM "
        "(SELECT DISTINCT asin, reviews_summary, title FROM purchases) "
        "WHERE reviews_summary.avg_rating IS NOT NULL GROUP BY reviews_summary.avg_rating"
    )
    ratings = spark.sql(
        "SELECT r.rating AS key, count(*) AS n FROM (SELECT DISTINCT asin, title, r.review_date, "
        "r.customer_id, r.rating, r.votes, r.helpful FROM purchases LATERAL VIEW inline(reviews) r) r "
        "WHERE r.rating IS NOT NULL GROUP BY r.rating"
    )
    per_customer = spark.sql(
        "SELECT r.customer_id AS arg1, count(*) AS row_count "
        "FROM purchases LATERAL VIEW inline(reviews) r WHERE r.customer_id IS NOT NULL "
        "GROUP BY r.customer_id"
    )

    customer_counts = (
        of("search-customer")
        .join(per_customer, "arg1", "left")
        .select("request_id", F.coalesce("row_count", F.lit(0)).alias("row_count"))
    )
    recommend_reqs = of("recommend-customer").select(
        "request_id", F.col("arg1").alias("customer_id"), F.lit(R.DEFAULT_K).alias("k")
    )
    recommended = (
        R.recommend_requests(products, recommend_reqs, clean_ids=False)
        .groupBy("request_id")
        .agg(F.count("*").alias("row_count"))
    )
    recommend_counts = (
        recommend_reqs.select("request_id")
        .join(recommended, "request_id", "left")
        .select("request_id", F.coalesce("row_count", F.lit(0)).alias("row_count"))
    )
    counts = (
        _text_counts(of("search-title"), titles, "title")
        .unionByName(_text_counts(of("search-category"), nodes, "category_name"))
        .unionByName(customer_counts)
        .unionByName(recommend_counts)
        .unionByName(_histogram_counts(of("search-review-count"), totals))
        .unionByName(_histogram_counts(of("search-review-avg-rating"), averages))
        .unionByName(_histogram_counts(of("search-customer-rating"), ratings))
    )
    return checked.join(counts, "request_id", "left").select(
        "request_id",
        "command",
        F.when(F.col("valid"), F.lit("ok")).otherwise(F.lit("error")).alias("status"),
        F.when(F.col("valid"), F.col("row_count").cast("long")).alias("row_count"),
    )
