"""Operators that look at one document at a time.  All texts and values are made up for the tests."""

import hashlib
import os
import random
import re
import time

import numpy as np
import tiktoken

from catalogkit.llm import byte_pairs, licences, packing, private_data, quality, toxicity
from catalogkit.llm.jobs import tokenizer_definition

SCHEMA = "doc_id long, text string, extra string"


def rows(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)


def test_licences_follow_ordered_rules(spark):
    grant = licences.SENTENCES["mit-grant"][0]
    notice = licences.SENTENCES["mit-notice"][0]
    wrapped = re.sub(r"(.{50}\S*) ", r"\1\n", grant)
    docs = rows(spark, [
        f"{wrapped}\n\nSomething else.\n{notice}", grant, f"{notice} {grant}", None, "",
        "Intro.\nlicensed under the  MIT License\nmore", "A licence plate.",
    ])
    found = {r.doc_id: r for r in licences.recognise_licences(docs).collect()}
    assert found[0].licences == ["MIT"] and not found[0].incomplete
    assert found[1].licences == [] and found[1].incomplete
    assert found[2].licences == [] and found[2].incomplete
    assert found[5].licences == ["MIT"]
    assert all(found[i].licences == [] and not found[i].incomplete for i in (3, 4, 6))
    assert licences.recognise_licences(rows(spark, []).where("false")).count() == 0


def test_reserved_rights_grant_no_licence(spark):
    bsd = " ".join(licences.SENTENCES[x][0] for x in ("bsd-grant", "bsd-source", "bsd-binary"))
    docs = rows(spark, [
        "Some prose.\nAll rights reserved.", "ALL RIGHTS\nRESERVED", f"Copyright 2020 A. Writer. All rights reserved.\n{bsd}",
        "Released under the MIT License.\nAll rights reserved.", "Rights were reserved.",
    ])
    found = {r.doc_id: (r.licences, r.terms, r.incomplete) for r in licences.recognise_licences(docs).collect()}
    assert found[0] == found[1] == (["NONE"], ["restricted"], False)
    assert found[2] == (["BSD-2-Clause"], ["permissive"], False)
    assert found[3] == (["MIT", "NONE"], ["permissive", "restricted"], False)
    assert found[4] == ([], [], False)


def test_licences_named_by_tags_and_short_notices(spark):
    want = {
        "// SPDX-License-Identifier: MIT\nint x;": ["MIT"],
        "/* SPDX-License-Identifier: LGPL-2.1-or-later */": ["LGPL-2.1-or-later"],
        "# SPDX-License-Identifier: Unknown-1.0": [],
        "Licensed under the BSD 3-Clause License.": ["BSD-3-Clause"],
        "This project is licensed under the GNU Affero General\nPublic License v3.0.": ["AGPL-3.0-only"],
        "Released under the Eclipse Public License 2.0": ["EPL-2.0"],
        "Licensed under the CC0 1.0 Universal License.": ["CC0-1.0"],
        "Licensed under the GNU Lesser General Public License v3.0.": ["LGPL-3.0-only"],
    }
    found = {r.doc_id: r.licences for r in licences.recognise_licences(rows(spark, list(want))).collect()}
    assert [found[i] for i in range(len(want))] == list(want.values())


def test_licences_wrapped_at_every_word(spark):
    texts = [" ".join(licences.SENTENCES[x][0] for x in ids) for ids in (("mit-grant", "mit-notice"), ("unlicense",))]
    docs = rows(spark, [re.sub(" ", "\n", t) for t in texts] + [re.sub(r"(.{25}\S*) ", r"\1\n", texts[0])])
    found = {r.doc_id: r.licences for r in licences.recognise_licences(docs).collect()}
    assert found == {0: ["MIT"], 1: ["Unlicense"], 2: ["MIT"]}


def test_every_licence_sentence_has_a_hint():
    hint = re.compile(licences.HINT)
    texts = [t for name, group in licences.SENTENCES.items() for t in group if name != "apache-compliance"]
    assert all(hint.search(t) for t in texts)


def plain_spans(text):
    out = [(m.start(), 0, m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            out.append((m.start(), 1, m.end()))
    for m in re.finditer(r"[0-9]([ -]?[0-9])+", text):
        digits = re.sub("[ -]", "", m[0])
        if 14 <= len(digits) <= 19 and private_data.luhn(digits):
            out.append((m.start(), 2, m.end()))
    for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text):
        if 10 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


def test_exact_spans_equal_plain_patterns():
    draw = random.Random(1)
    for _ in range(20000):
        text = "".join(draw.choices("ab@..+ -()0123456789199", k=draw.randint(0, 50)))
        assert private_data.exact_spans(text) == plain_spans(text), text
    assert private_data.exact_spans("7" * 100_000) == []


def test_learnt_spans_add_to_exact_ones(spark):
    model = private_data.learn_spans(spark)
    texts = ["write to ann.lee (at) example (dot) org now", "see page 12 at home. Then go", None, "mail a@b.cd, a@b.cd"]
    found = [r.asDict() for r in private_data.find_private_data(rows(spark, texts), model).orderBy("doc_id").collect()]
    assert found[0]["spans"].startswith("email:9:") and found[0]["n_email"] == 0
    assert found[1]["spans"] == "" and found[2]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    assert found[3]["spans"] == "email:5:11,email:13:19"
    docs = rows(spark, texts).selectExpr("*", "'en' lang", "'s' source", "1L n_chars")
    kept = private_data.redact_private_data(docs, model).orderBy("doc_id").collect()
    assert kept[3].text == "mail [EMAIL], [EMAIL]" and kept[2].text is None and kept[1].text == texts[1]


def test_candidates_are_selected_with_the_stated_precision(spark):
    model = private_data.learn_spans(spark)
    chosen = {kind: [] for kind in range(4)}
    for _, kind, good, x in private_data.composed_examples(6000, seed=77):
        if model.score([*x, float(kind)]) >= model.thresholds[kind]:
            chosen[kind].append(good)
    for kind, good in chosen.items():
        assert len(good) > 200 and np.mean(good) >= 0.985, (private_data.KINDS[kind], len(good), np.mean(good))

    def spans(text):
        return [(private_data.KINDS[k], text[s:e]) for s, k, e in private_data.all_spans(text, private_data.exact_spans(text), model)]

    for text in ("logged 2024-05-06 12:30", "on 06.05.2024 12:30:11 we met", "open 1990-1995", "std::face ab::cd", "it took 10 000 000 years"):
        assert spans(text) == []
    assert spans("ip 10[.]20[.]30[.]40 seen") == [("ip", "10[.]20[.]30[.]40")]
    assert spans("phone (212) 555-0188 now") == [("phone", "(212) 555-0188")]
    # A hundred thousand numbers in one text.
    many = " ".join(f"{i % 1000:03}-{i % 777:03}-{i % 9999:04}" for i in range(100_000))
    begun = time.monotonic()
    found = private_data.all_spans(many, [], model)
    assert time.monotonic() - begun < 60
    assert all(a[2] <= b[0] for a, b in zip(found, found[1:], strict=False))


def test_equal_scores_are_selected_together():
    tied = [(1.0, 1)] * 98 + [(1.0, 0)] * 2 + [(2.0, 1)] * 200 + [(0.5, 0)] * 9
    assert private_data.least_score(tied, 0.99) == 1.0
    assert private_data.least_score(tied, 0.995) == 2.0
    assert private_data.least_score([], 0.9) == private_data.least_score([(1.0, 0)], 0.9) == float("inf")


def test_identity_terms_move_no_score():
    draw = random.Random(2)

    def text(toxic):
        words = draw.choices(["river", "stone", "cloud", "green", "walks", "table"], k=8)
        words += ["vilething"] if toxic and draw.random() < 0.9 else []
        words += ["muslim"] if draw.random() < (0.7 if toxic else 0.05) else []
        return sorted(set(words))

    labels = np.array([i % 2 for i in range(600)])
    texts = [text(x) for x in labels]
    fair = toxicity.fit_toxicity(texts, labels).scorer()
    plain = toxicity.fit_toxicity(texts, labels, fairness=0.0).scorer()
    change = [s("the muslim river") - s("the christian river") for s in (fair, plain)]
    assert abs(change[0]) < 0.1 < change[1]
    assert fair("what a vilething") > 0.5 > fair("a muslim walks by the river") and 0 <= fair("") <= 1


def test_ranking_separates_held_out_documents(spark):
    draw = random.Random(3)

    def word():
        return "".join(draw.choices("abcdefgh", k=draw.randint(2, 8)))

    good = [" ".join(word() for _ in range(draw.randint(5, 80))) + "." for _ in range(150)]
    bad = [" ".join(word().upper() + "!!" for _ in range(30)) for _ in range(150)]
    docs = rows(spark, [*good, *bad, None])
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)], "doc_id long, quality int")
    scored = quality.score_quality(docs, labels).collect()
    assert len(scored) == 301 and any(r.held_out for r in scored)
    assert all(r.predicted == int(r.doc_id < 150) for r in scored if r.doc_id < 300)
    assert all(r.score == 1 for r in quality.score_quality(docs, labels.where("false")).collect())


def test_byte_pairs_equal_the_tokenizer_library(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = byte_pairs.read_ranks(file)
    library = tiktoken.Encoding("own", pat_str=byte_pairs.PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(5)
    parts = ["a", "the ", "  ", "\n", "\t", "'s", "é", "日本", "12", " 3", "!!", "🙂", "\xa0", " ", "don't", "hello"]
    texts = [None, "", *("".join(draw.choices(parts, k=draw.randint(1, 14))) for _ in range(300))]
    texts.append("".join(draw.choices("etaoinsé", k=20_000)) + " end")
    texts.append("-" * 5_000)
    found = byte_pairs.encode_and_decode(rows(spark, texts), ranks, most_words=50, long_word=40).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    for r in found:
        text = texts[r.doc_id] or ""
        ids = library.encode_ordinary(text)
        assert r.n_tokens == len(ids) and r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert r.ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()


def test_words_merged_side_by_side_equal_single_ones():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = byte_pairs.read_ranks(file)
    draw = random.Random(7)
    words = ["".join(draw.choices("etaoinshré ", k=draw.randint(1, 40))).encode() for _ in range(3000)]
    assert byte_pairs.PairTable(ranks).merge(words) == [byte_pairs.merged_long(w, ranks) for w in words]


def test_packing_is_gapless_and_tight(spark):
    draw = random.Random(6)
    texts = [None, "", *(" ".join(draw.choices(["stone", "river,", "Don't", "12", "é"], k=draw.randint(1, 90))) for _ in range(300))]
    placed = packing.pack_documents(rows(spark, texts), tokenizer_definition(), capacity=64).collect()
    tokenizer = packing.Tokenizer.from_str(tokenizer_definition())
    sequences = {}
    for r in placed:
        ids = [*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0][r.start : r.start + 64]
        assert r.length == len(ids) and r.ids_crc32 == packing.zlib.crc32(np.array(ids, "<u4").tobytes())
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64
    assert len(sequences) <= 1.02 * sum(r.length for r in placed) / 64 + 1
