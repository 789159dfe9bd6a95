"""The corpus manifest against a tree hashed on plain lists.  All documents are made up."""

import hashlib

import pytest
from pyspark.sql import functions as F

from catalogkit.llm import manifest as M

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, place string, tree long"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row[:5]
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return h(*values)


def climb(nodes):
    """The top of a tree, and the siblings of each node on the way there."""
    proofs, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 3, len(nodes))) for i in range(0, len(nodes), 3)]
        for run in runs:
            for at in run:
                pair = ("".join(nodes[i] for i in run if i < at), "".join(nodes[i] for i in run if i > at))
                for m in members[at]:
                    proofs[m].append(pair)
        members = [[m for i in run for m in members[i]] for run in runs]
        nodes = [h(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def plain_manifest(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row[3], []).append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        ordered = sorted(sources[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        trees[name] = (ordered, *climb([leaf(r) for r in ordered]))
    root, upper = climb([trees[name][1] for name in names])
    return sorted(
        (str(r[0]), leaf(r), top, root, tuple(proof + upper[i]))
        for i, name in enumerate(names) for ordered, top, proofs in [trees[name]] for r, proof in zip(ordered, proofs, strict=True)
    )


def made_rows():
    rows = [(7 * i % 1009, f"text {i}\nline", "en", "hot", i, "x", 1) for i in range(250)]
    rows += [(2000 + i, "ü" * i, None, f"s{i % 7}", None, "x", 1) for i in range(40)]
    rows += [(3000, None, None, None, None, "x", 1), (3001, "", "en", "", 0, "x", 1), (3002, "long " * 50_000, "en", "é", 1, "x", 1)]
    rows += [(None, "no id", "en", "hot", 1, "x", 1), (5, "same", "en", "hot", 4, "x", 1), (5, "same", "en", "hot", 4, "x", 1)]
    return rows


@pytest.mark.parametrize("levels", [1, 2, 7])
def test_manifest_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(M, "BLOCK_LEVELS", levels)
    monkeypatch.setattr(M, "BLOCK", 3**levels)
    rows = made_rows()
    out = M.corpus_manifest(spark.createDataFrame(rows[::-1], SCHEMA).repartition(5), ("place",))
    folded = out.withColumn("folded", M.folded_root(F.col("leaf"), F.col("proof"))).withColumn("digest", M.proof_digest(F.col("proof"))).collect()
    got = sorted((str(r.doc_id), r.leaf, r.subroot, r.root, tuple((s.left, s.right) for s in r.proof)) for r in folded)
    assert got == plain_manifest(rows)
    assert all(r.folded == r.root and r.place == "x" for r in folded)
    assert all(r.digest == h(*(s.left + s.right for s in r.proof)) for r in folded)


def test_changed_documents_are_found(spark):
    rows = made_rows()
    docs = spark.createDataFrame(rows, SCHEMA)
    manifest = M.corpus_manifest(docs)
    changed = docs.withColumn("text", F.when(F.col("doc_id") == 7, "forged").otherwise(F.col("text")))
    unknown = docs.limit(1).withColumn("doc_id", F.lit(99_999).cast("long"))
    checked = M.check_documents(changed.unionByName(unknown), manifest).collect()
    assert len(checked) == len(rows) + 1
    assert {r.doc_id for r in checked if not r.verified} == {7, 99_999}


def test_one_and_no_documents(spark):
    docs = spark.createDataFrame(made_rows()[:1], SCHEMA)
    only = M.corpus_manifest(docs).first()
    assert only.leaf == only.subroot == only.root and only.proof == []
    assert M.corpus_manifest(docs.where("false")).count() == 0
