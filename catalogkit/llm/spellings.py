"""Spelling variants of words, found by chunks that survive one edit.

Two words that differ by one letter agree in one half: the shorter word is cut
into two disjoint chunks, and the longer one offers its grams at the places that
a chunk can have moved to, the same one or the next.  Endings and beginnings are
shared by thousands of words, so the half that holds the edit is cut in two in
the same way: one of its chunks has to match as well.  What is left to compare
is a quarter of the word.
"""

from __future__ import annotations

from math import ceil, log, log2

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogkit.llm.tables import stored

NO_LETTERS = "[^A-Za-z\\u00C0-\\u00FF]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word) of each run of Latin letters in each whole text, A-Z in lower case."""
    runs = F.split(F.translate("text", UPPER, LOWER), NO_LETTERS)
    return docs.select("doc_id", F.explode(runs).alias("word")).where("word != ''")


def count_words(runs: DataFrame, letters: int = 6, times: int = 5) -> DataFrame:
    """(word, n) of words of at least so many letters that occur so many times; nulls don't count."""
    long_enough = runs.where(F.char_length("word") >= letters)
    return long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= times)


def _signatures(words: DataFrame, extra: int) -> DataFrame:
    """Each word without one of its quarters: (size, quarter, rest, middle, word, n).

    With `extra` 1 the word stands for one of `size` letters with a letter put
    into that quarter: the chunks behind it are read one place further on.
    """
    size, half = F.col("size"), F.floor(F.col("size") / 2)
    borders = [F.lit(0), F.floor(half / 2), half, half + F.floor((size - half) / 2), size]
    quarters = []
    for quarter in range(4):
        start, end = borders[quarter].cast("int"), (borders[quarter + 1] + extra).cast("int")
        quarters.append(F.struct(
            F.lit(quarter).alias("quarter"),
            # chunks before and behind the quarter
            F.struct(
                F.substring("word", F.lit(1), start).alias("before"),
                F.substring("word", end + 1, F.char_length("word")).alias("behind"),
            ).alias("rest"),
            F.substring("word", start + 1, end - start).alias("middle"),
        ))
    sized = words.withColumn("size", F.char_length("word") - extra)
    return sized.select("size", F.inline(F.array(*quarters)), "word", "n")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): pairs of distinct words one inserted, deleted or replaced letter apart.

    Each pair appears in both directions, once.
    """
    short = _signatures(words, 0)
    long = short.unionByName(_signatures(words, 1)).withColumnsRenamed(
        {"word": "near", "n": "near_n", "middle": "near_middle"}
    )
    one_edit = F.levenshtein("middle", "near_middle", 1) == 1
    longer = F.char_length("near") > F.char_length("word")
    pairs = (
        short.join(long, ["size", "quarter", "rest"])
        .where((longer | (F.col("word") < F.col("near"))) & one_edit)
        .select("word", "n", "near", "near_n")
        .distinct()  # a letter put between two quarters is found in both
    )
    both = F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    return pairs.select(F.inline(both))


def _last_forms(links: DataFrame, most_links: int) -> DataFrame:
    """(word, root): where the links (word, form) lead in the end; every round doubles the reach."""
    reached = links.select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(max(1, most_links)))):
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = reached.join(onward, "root", "left")
        reached = stored(further.select("word", F.coalesce("_next", "root").alias("root")), "spelling-roots")
    return reached


def group_spellings(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Per word of (word, n), distinct: form, root, n, n_near and form_n.

    A word's form is its commonest near word, the first in code-point order
    among equals, if that is at least `ratio` times as common as the word; root
    follows forms to the last one.  n_near counts near words.  Without a form,
    form and form_n are null and root is the word itself.
    """
    if ratio < 2:
        raise ValueError(f"the ratio must be 2 or more, so that forms lead to ever commoner words: {ratio!r}")
    words = stored(words.select("word", "n"), "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), F.col("near").alias("form")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("_best"))
    known = words.join(near, "word", "left")
    common = -F.col("_best.minus_n") >= ratio * F.col("n")
    formed = stored(
        known.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(common, F.col("_best.form")).alias("form"),
            F.when(common, -F.col("_best.minus_n")).alias("form_n"),
        ),
        "spelling-forms",
    )
    ends = words.agg(F.min("n"), F.max("n")).first()
    # Every link leads to a word `ratio` times as common, which bounds their number.
    most = int(log(ends[1] / ends[0], ratio)) + 1 if ends[0] else 1
    roots = _last_forms(formed.where("form is not null").select("word", "form"), most)
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
