from collections import defaultdict, deque

import numpy as np
import pytest
from pyspark.sql import functions as F

from catalogkit.operators import graph as G
from catalogkit.plans import graph as J
from catalogkit.sources.tables import read_table
from tests.conftest import data_root
from tests.oracle import assert_same_rows

CASES = [
    (J.similar_edges_job, J.SIMILAR_EDGES_SQL),
    (J.dangling_similar_links_job, J.DANGLING_SIMILAR_LINKS_SQL),
    (J.similar_in_degree_top_job, J.SIMILAR_IN_DEGREE_TOP_SQL),
    (J.mutual_similar_pairs_job, J.MUTUAL_SIMILAR_PAIRS_SQL),
    (J.similar_two_hop_job, J.SIMILAR_TWO_HOP_SQL),
    (J.similar_distances_job, J.SIMILAR_DISTANCES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql):
    root = data_root("sf0.01")
    assert_same_rows(job(spark, root), sql, root)


def _graph(spark, root):
    rows = read_table(spark, root, "product_catalog").select("asin", "similar_asins").collect()
    nodes = [r.asin for r in rows]
    known = set(nodes)
    edges = {(r.asin, t) for r in rows for t in r.similar_asins if t in known and t != r.asin}
    return nodes, edges


def test_components_match_union_find(spark):
    root = data_root("sf0.01")
    nodes, edges = _graph(spark, root)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = defaultdict(list)
    for n in nodes:
        members[find(n)].append(n)
    want = {}
    for group in members.values():
        low = min(group)
        for n in group:
            want[n] = (low, len(group))
    got = {r.asin: (r.component, r.size) for r in J.similar_components_job(spark, root).collect()}
    assert got == want


def test_pagerank_matches_dense_solution(spark):
    root = data_root("sf0.01")
    nodes, edges = _graph(spark, root)
    index = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    outdeg = np.zeros(n)
    for a, _ in edges:
        outdeg[index[a]] += 1
    m = np.zeros((n, n))
    for a, b in edges:
        m[index[b], index[a]] += 1.0 / outdeg[index[a]]
    d = G.DAMPING
    dangling = (outdeg == 0).astype(float)
    # r = (1-d)/N + d (M r + (dangling . r)/N), with sum(r) = 1
    a_mat = np.eye(n) - d * (m + np.outer(np.ones(n), dangling) / n)
    r = np.linalg.solve(a_mat, np.full(n, (1 - d) / n))
    got = {row.asin: row.rank for row in J.similar_pagerank_job(spark, root).collect()}
    assert len(got) == n
    for node, i in index.items():
        assert abs(got[node] - r[i]) <= 1e-6 * r[i]


def test_distances_match_bfs_from_each_kind_of_source(spark):
    root = data_root("sf0.01")
    nodes, edges = _graph(spark, root)
    adj = defaultdict(list)
    for a, b in edges:
        adj[a].append(b)
    for source in [nodes[0], J.DEFAULT_SOURCE, "NOT-AN-ASIN"]:
        want = {}
        if source in set(nodes):
            want[source] = 0
            queue = deque([source])
            while queue:
                x = queue.popleft()
                for y in adj[x]:
                    if y not in want:
                        want[y] = want[x] + 1
                        queue.append(y)
        got = {r.asin: r.distance for r in J.similar_distances_job(spark, root, source).collect()}
        assert got == want


def test_placed_tables_are_joined_where_they_are(spark, monkeypatch):
    """Made-up products in a chain with a way back; more of them than a partition takes."""
    monkeypatch.setattr(G, "PART", 10)
    chain = [(f"P{i:02}", [f"P{i + 1:02}", f"P{i // 2:02}", "GONE"]) for i in range(30)]
    products = spark.createDataFrame(chain, "asin string, similar_asins array<string>")
    placed = G._Placed(products)
    a, b = (placed.keep(placed.dealt(products.select("asin", F.lit(n).alias(n)))) for n in "ab")
    assert a.count() == b.count() == 30
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = a.join(b, "asin")
        assert "ENSURE_REQUIREMENTS" not in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == 30 and placed.parts == 3
        assert {tuple(r) for r in G.hop_distances(products, "P00").collect()} == {(f"P{i:02}", i) for i in range(30)}
        assert G.hop_distances(products, "P00", max_rounds=2).count() == 3
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        placed.close()
