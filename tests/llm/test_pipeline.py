"""The pipeline from documents to packed sequences, on made-up documents."""

import random

import corpus_pipeline
from catalogkit.llm.tables import DOCUMENT_COLUMNS

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, prefix string"


def made_tables(spark, folder):
    """Prose, shouted junk, copies, a shared passage, personal data and odd rows; labels for some."""
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdefghilmnoprst", k=draw.randint(2, 9))) for _ in range(900)]

    def prose(n):
        return ". ".join(" ".join(draw.choices(words, k=10)).capitalize() for _ in range(n // 10)) + "."

    passage = " ".join(draw.choices(words, k=60))
    texts = [prose(draw.randint(40, 200)) for _ in range(150)]
    texts += [" ".join("BUY!!! %%% $$$" for _ in range(draw.randint(20, 60))) for _ in range(60)]
    good = list(range(150))
    copies = [texts[3], texts[3], texts[3] + " again"]
    shared = [f"{prose(80)} {passage} {prose(80)}" for _ in range(2)]
    private = [f"{prose(80)} Write to ann.writer@example.org today."]
    odd = [None, "", texts[5] + " " + prose(400_000)]
    rows = [(i, t, "en", "s", None, "x") for i, t in enumerate([*texts, *copies, *shared, *private, *odd])]
    rows.append(rows[7])
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i in good), 0) for i in range(len(texts))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return len(texts)


def test_every_stage_takes_effect(spark, tmp_path):
    first_copy = made_tables(spark, tmp_path)
    docs, seen = corpus_pipeline.documents(spark, str(tmp_path)), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, str(tmp_path)), "stage")
        if name != "packing":
            assert docs.columns == list(DOCUMENT_COLUMNS)
            seen[name] = {r.doc_id: r.text for r in docs.collect()}
    assert not {i for i in seen["quality"] if 150 <= i < 210} and set(range(150)) <= set(seen["quality"])
    group = {3, first_copy, first_copy + 1, first_copy + 2}
    assert len(group & set(seen["near duplicates"])) == 1
    shared = [seen["repeated passages"][first_copy + 3 + i].split() for i in (0, 1)]
    assert len(shared[0]) - len(shared[1]) > 40
    assert "[EMAIL] today" in seen["personal data"][first_copy + 5]
    packed = docs.collect()
    assert {r.doc_id for r in packed} == set(seen["personal data"])
    places = sorted((r.sequence_id, r.offset, r.length) for r in packed)
    for (a, at, length), (b, then, _) in zip(places, places[1:], strict=False):
        assert then == (at + length if a == b else 0)


def test_empty_tables(spark, tmp_path):
    made_tables(spark, tmp_path / "full")
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tmp_path}/full/{name}.parquet").where("false").write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
