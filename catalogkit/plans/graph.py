"""Similar-product graph jobs over product_catalog, with reference SQL where SQL can state them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from catalogkit.operators import graph as G
from catalogkit.sources.tables import read_table, write_result

DEFAULT_SOURCE = "912LNTV033"


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "product_catalog")


def similar_edges_job(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the link table (to `target`, or a new work folder) and return it."""
    return write_result(spark, G.similar_edges(_catalog(spark, root)), "similar-edges", target)


def dangling_similar_links_job(spark: SparkSession, root: str) -> DataFrame:
    return G.dangling_similar_links(_catalog(spark, root))


def similar_in_degree_top_job(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    return G.in_degree_top(_catalog(spark, root), n)


def mutual_similar_pairs_job(spark: SparkSession, root: str) -> DataFrame:
    return G.mutual_similar_pairs(_catalog(spark, root))


def similar_two_hop_job(spark: SparkSession, root: str) -> DataFrame:
    return G.two_hop_reach(_catalog(spark, root))


def similar_components_job(spark: SparkSession, root: str) -> DataFrame:
    return G.connected_components(_catalog(spark, root))


def similar_pagerank_job(spark: SparkSession, root: str) -> DataFrame:
    return G.pagerank(_catalog(spark, root))


def similar_distances_job(
    spark: SparkSession, root: str, source: str = DEFAULT_SOURCE
) -> DataFrame:
    return G.hop_distances(_catalog(spark, root), source)


# Reference SQL (DuckDB).

_EDGES = """
links AS (SELECT asin AS src, unnest(similar_asins) AS dst FROM product_catalog),
e AS (
  SELECT DISTINCT l.src, l.dst FROM links l JOIN product_catalog p ON p.asin = l.dst
  WHERE l.src <> l.dst
)
"""

SIMILAR_EDGES_SQL = """
WITH l AS (
  SELECT asin AS source_asin, unnest(similar_asins) AS target_asin,
         generate_subscripts(similar_asins, 1) AS position
  FROM product_catalog
)
SELECT l.source_asin, CAST(l.position AS INTEGER) AS position, l.target_asin,
       p.product_id AS target_product_id
FROM l LEFT JOIN product_catalog p ON p.asin = l.target_asin
"""

DANGLING_SIMILAR_LINKS_SQL = """
WITH l AS (SELECT product_id, unnest(similar_asins) AS target_asin FROM product_catalog)
SELECT target_asin, count(*) AS links, count(DISTINCT product_id) AS sources
FROM l WHERE target_asin NOT IN (SELECT asin FROM product_catalog)
GROUP BY target_asin
"""

SIMILAR_IN_DEGREE_TOP_SQL = (
    "WITH "
    + _EDGES
    + """,
d AS (SELECT dst AS asin, count(*) AS in_degree FROM e GROUP BY dst),
r AS (
  SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, asin ASC) AS INTEGER) AS rank,
         asin, in_degree FROM d
)
SELECT r.rank, r.asin, p.title, r.in_degree FROM r JOIN product_catalog p ON p.asin = r.asin
WHERE r.rank <= 100
"""
)

MUTUAL_SIMILAR_PAIRS_SQL = (
    "WITH "
    + _EDGES
    + """
SELECT DISTINCT least(a.src, a.dst) AS asin_a, greatest(a.src, a.dst) AS asin_b
FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src
"""
)

SIMILAR_TWO_HOP_SQL = (
    "WITH "
    + _EDGES
    + """,
two AS (
  SELECT src, dst FROM e
  UNION SELECT a.src, b.dst FROM e a JOIN e b ON a.dst = b.src
),
r1 AS (SELECT src, count(*) AS n FROM e GROUP BY src),
r2 AS (SELECT src, count(DISTINCT dst) AS n FROM two WHERE src <> dst GROUP BY src)
SELECT p.asin, coalesce(r1.n, 0) AS reach1, coalesce(r2.n, 0) AS reach2
FROM product_catalog p LEFT JOIN r1 ON r1.src = p.asin LEFT JOIN r2 ON r2.src = p.asin
"""
)

SIMILAR_DISTANCES_SQL = (
    "WITH RECURSIVE "
    + _EDGES
    + """,
bfs(asin, d) AS (
  SELECT asin, 0 FROM product_catalog WHERE asin = '912LNTV033'
  UNION
  SELECT e.dst, bfs.d + 1 FROM bfs JOIN e ON e.src = bfs.asin
  WHERE bfs.d < (SELECT count(*) FROM product_catalog)
)
SELECT asin, CAST(min(d) AS INTEGER) AS distance FROM bfs GROUP BY asin
"""
)
