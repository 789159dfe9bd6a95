"""Operators that compare documents or vectors, against brute force.  All rows are made up."""

import hashlib
import random

import numpy as np

from catalogkit.llm import fingerprints, repeated_passages, shingle_join, vector_links


def made_documents(spark):
    """Random texts, copies with and without edits, shared passages, and odd rows."""
    draw = random.Random(4)
    words = ["w%d" % i for i in range(400)]
    texts = [draw.choices(words, k=draw.randint(1, 150)) for _ in range(120)]
    passage = draw.choices(words, k=40)
    for i in range(80):
        copy = list(texts[i % 7])
        for _ in range(i % 4):
            copy[draw.randrange(len(copy))] = draw.choice(words)
        texts.append(copy)
    texts += [[*draw.choices(words, k=9), *passage, *draw.choices(words, k=9)] for _ in range(30)]
    texts += [["same"] * 90, ["same"] * 90]
    joined = [" ".join(t) for t in texts] + [None, "", " \n ", "Two words"]
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(joined)], "doc_id long, text string, prefix string")


def components(n, pairs):
    least = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            m = min(least[a], least[b])
            if (least[a], least[b]) != (m, m):
                least[a] = least[b] = m
                changed = True
    return least


def test_near_duplicates_equal_brute_force(spark):
    docs = made_documents(spark)
    texts = [(r.text or "").lower().split() for r in docs.orderBy("doc_id").collect()]
    sets = [{tuple(t[i : i + 3]) for i in range(max(1, len(t) - 2))} if t else set() for t in texts]
    pairs = [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
        if a and b and 100 * len(a & b) >= 90 * len(a | b)
    ]
    want = components(len(sets), pairs)
    for r in shingle_join.group_near_duplicates(docs).collect():
        assert (r.n_shingles, r.component_id) == (len(sets[r.doc_id]), want[r.doc_id])
    kept = shingle_join.drop_near_duplicates(docs, size=3, percent=90)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(want))
    clashing = shingle_join.drop_near_duplicates(docs.selectExpr("*", "doc_id + 1 as _id", "prefix as _text"), 3, 90)
    assert sorted((r.doc_id, r._id, r._text) for r in clashing.collect()) == [(i, i + 1, "x") for i in sorted(set(want))]


def test_repeated_rows_change_no_group(spark):
    docs = made_documents(spark)
    once = {tuple(r) for r in shingle_join.group_near_duplicates(docs).collect()}
    thrice = shingle_join.group_near_duplicates(docs.union(docs).union(docs)).collect()
    assert len(thrice) == 3 * docs.count() and {tuple(r) for r in thrice} == once


def test_repeats_equal_brute_force(spark):
    docs = made_documents(spark)
    texts = [(r.text or "").split() for r in docs.orderBy("doc_id").collect()]
    first, want = set(), []
    for t in texts:
        keep = [True] * len(t)
        for i in range(len(t) - 19):
            window = tuple(t[i : i + 20])
            if window in first:
                keep[i : i + 20] = [False] * 20
            first.add(window)
        want.append([w for w, k in zip(t, keep, strict=True) if k])
    for bits in (27, 15):  # a crowded filter changes nothing
        for r in repeated_passages.remove_repeats(docs, filter_bits=bits).collect():
            assert r.text.split() == want[r.doc_id]
            assert (r.n_words, r.n_removed) == (len(texts[r.doc_id]), len(texts[r.doc_id]) - len(want[r.doc_id]))


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    v = draw.normal(size=(500, 16))
    v[100:180] = v[0] + 0.1 * draw.normal(size=(80, 16))
    v[200:210] = v[1]
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    want = components(500, [(i, j) for i, j in zip(*np.nonzero(near), strict=True) if i > j])
    odd = [(500, None), (501, [0.0] * 16), (502, [float("nan")] * 16), (503, [None] * 16)]
    table = spark.createDataFrame([*((i, x.tolist()) for i, x in enumerate(v)), *odd], "vec_id long, embedding array<double>")
    for r in vector_links.link_vectors(table, shards=3, block=200).collect():
        alone = r.vec_id >= 500
        assert r.n_links == (0 if alone else near[r.vec_id].sum() - 1)
        assert r.component_id == (r.vec_id if alone else want[r.vec_id])
        assert r.kept == (r.component_id == r.vec_id)


def test_links_count_every_copy_of_a_common_vector(spark):
    draw = np.random.default_rng(2)
    v = draw.normal(size=(700, 16))
    v[100:500] = v[0]
    v[500:520] = v[0] + 0.05 * draw.normal(size=(20, 16))
    v[600:603] = v[1]
    v[603:605] = 2 * v[1]
    unit = v / np.linalg.norm(v, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    want = components(700, [(i, j) for i, j in zip(*np.nonzero(near), strict=True) if i > j])
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    found = vector_links.link_vectors(table, shards=1).collect()
    assert len(found) == 700
    for r in found:
        assert (r.n_links, r.component_id) == (near[r.vec_id].sum() - 1, want[r.vec_id])
        assert r.kept == (r.component_id == r.vec_id)


def test_shards_stay_small_when_the_table_grows(spark, monkeypatch):
    tables = {}

    def kept(df, label, store=vector_links.stored):
        tables[label] = store(df, label)
        return tables[label]

    monkeypatch.setattr(vector_links, "stored", kept)
    monkeypatch.setattr(vector_links, "SHARD_VALUES", 160, raising=False)
    v = np.random.default_rng(5).normal(size=(400, 8))
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    assert vector_links.link_vectors(table).count() == 400
    sizes = [len(r.ids) // 8 for r in tables["graphs"].select("ids").collect()]
    assert sum(sizes) == 400 and max(sizes) <= 40  # 20 on average


def test_crowds_of_almost_equal_vectors_are_found_whole():
    draw = np.random.default_rng(3)
    v = draw.normal(size=(900, 16))
    v[:300] = v[0] * draw.uniform(0.5, 2, (300, 1))
    v = draw.permutation(v / np.linalg.norm(v, axis=1, keepdims=True)).astype(np.float32)
    near = v @ v.T >= 0.9
    found = sum(len(x) for _, x in vector_links.SmallWorld(v).within(v, 0.9, 0.98))
    assert 0.98 * near.sum() <= found <= near.sum()


def test_fingerprints_follow_the_next_document(spark):
    docs = made_documents(spark)
    texts = [r.text or "" for r in docs.orderBy("doc_id").collect()]
    found = {r.doc_id: r for r in fingerprints.compare_with_edited(docs, ranges=5).collect()}
    assert len(found) == len(texts)
    for i, t in enumerate(texts):
        k = len(t) // 4
        edited = t[: len(t) - k] + texts[(i + 1) % len(texts)][:k]
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i].near_edited == fingerprints.likeness(found[i].fingerprint, fingerprints.fingerprint(edited))
    assert fingerprints.likeness(found[3].fingerprint, found[3].fingerprint) == 1


def test_empty_tables_give_empty_results(spark):
    docs = made_documents(spark).where("false")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert fingerprints.compare_with_edited(docs).count() == 0
    assert repeated_passages.remove_repeats(docs).count() == 0
    assert shingle_join.group_near_duplicates(docs).count() == 0
    assert vector_links.link_vectors(vectors).count() == 0


def test_a_graph_is_sent_once_for_many_blocks_of_queries(spark, monkeypatch):
    plans = {}

    def kept(df, label, store=vector_links.stored):
        plans[label] = df
        return store(df, label)

    monkeypatch.setattr(vector_links, "stored", kept)
    v = np.random.default_rng(6).normal(size=(640, 8))
    table = spark.createDataFrame([(i, x.tolist()) for i, x in enumerate(v)], "vec_id long, embedding array<double>")
    assert vector_links.link_vectors(table, shards=24, block=20).count() == 640
    plan = plans["vector-links"]._jdf.queryExecution().optimizedPlan().toString()
    assert "RepartitionByExpression [shard" in plan and ", 192" in plan  # 32 blocks share two copies of 24 graphs


def test_shingles_are_shuffled_once_to_find_hubs_and_groups(spark):
    """Made-up shingles 1 to 3; the document with the least `alone` is the hub."""
    rows = [(1, 10, 2, 5), (1, 11, 0, 5), (1, 12, 0, 6), (2, 10, 1, 5), (2, 11, 1, 5), (3, 12, 0, 6)]
    tokens = spark.createDataFrame(rows, "token long, node long, alone int, group long")
    hubs = shingle_join.with_hubs(tokens)
    several = shingle_join.of_several_groups(tokens)
    assert sorted(map(tuple, hubs.collect())) == [(10, 11), (11, 10), (12, 11)]
    assert sorted(r.node for r in several.collect()) == [10, 11, 12]
    for found in (hubs, several):
        plan = found._jdf.queryExecution().sparkPlan().toString()
        assert "Join" not in plan
