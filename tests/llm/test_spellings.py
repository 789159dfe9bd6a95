"""Spelling variants against a comparison of all words.  All words are made up."""

import random
from collections import Counter

import pytest

from catalogkit.llm import spellings as S


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def made_words():
    draw = random.Random(2)
    stems = ["".join(draw.choices("abéü", k=draw.randint(5, 12))) + draw.choice(["", "tion", "aaaa"]) for _ in range(150)]
    words = Counter()
    for stem in stems:
        words[stem] += draw.choice([5, 30, 700])
        for _ in range(4):
            at, letter = draw.randrange(len(stem)), draw.choice("abéü")
            other = draw.choice([stem[:at] + stem[at + 1 :], stem[:at] + letter + stem[at:], stem[:at] + letter + stem[at + 1 :]])
            words[other] += draw.choice([5, 6, 40, 200])
    return {w: n for w, n in words.items() if len(w) >= 6}


def plain_groups(words, ratio=5):
    near = {w: [v for v in words if v != w and one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= ratio * words[w] else None
    out = set()
    for w in words:
        root = w
        while form[root]:
            root = form[root]
        out.add((w, form[w], root, words[w], len(near[w]), words[form[w]] if form[w] else None))
    return out


def test_groups_equal_a_comparison_of_all_words(spark):
    words = made_words()
    table = spark.createDataFrame([(w, n, 1, "x") for w, n in words.items()], "word string, n long, size int, near string")
    want = plain_groups(words)
    assert sum(r[1] is not None for r in want) > 50 and any(r[1] != r[2] for r in want if r[1])
    assert {tuple(r) for r in S.group_spellings(table).collect()} == want


def test_runs_and_counts(spark):
    texts = ["Straße ÉCOLE x9y", "école École", None, "", "--- 12", "q" * 200_000 + " word's"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    runs = S.letter_runs(docs)
    got = Counter((r.doc_id, r.word) for r in runs.collect())
    assert got == Counter([(0, "straße"), (0, "École"), (0, "x"), (0, "y"), (1, "école"), (1, "École"),
                           (5, "q" * 200_000), (5, "word"), (5, "s")])
    counted = S.count_words(runs, letters=5, times=2)
    assert {tuple(r) for r in counted.collect()} == {("École", 2)}


def test_edge_cases(spark):
    empty = spark.createDataFrame([], "word string, n long")
    assert S.group_spellings(empty).count() == 0
    alone = spark.createDataFrame([("single", 5)], "word string, n long")
    assert [tuple(r) for r in S.group_spellings(alone).collect()] == [("single", None, "single", 5, 0, None)]
    with pytest.raises(ValueError, match="ratio"):
        S.group_spellings(empty, 1)
