"""Language identification by prediction by partial matching.

For each language, a tree of byte contexts up to four bytes long says how likely
every next byte is.  A byte not yet seen in a context is coded as an escape to the
context one byte shorter, where the bytes already ruled out no longer take up
probability.  The statistics are frozen after learning, so a text's code length
in bits is exact, and the language that codes it shortest is predicted.

With frozen statistics the code length of a byte depends only on the last five
bytes.  It is worked out beforehand for every sequence met in learning, along with
what an escape from each context costs; coding a text is then a few array look-ups
for all its bytes at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from catalogkit.llm.tables import fold_remainder

FOLDS, HELD_OUT = 4, 2
#: Bytes of context.
ORDER = 4
UNKNOWN = "und"
#: Stands before each text, as the context of its first bytes.
START = b"\n" * ORDER
#: Bytes looked up at once, which bounds the memory of a task.
BLOCK = 1 << 19


def sequences(raw: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each length from one byte up, the number that stands for the last so many bytes at each place.

    A leading 1 keeps sequences of different lengths apart.  The first ORDER
    bytes serve as context only.
    """
    ends = np.zeros(len(raw) - ORDER, np.uint64)
    for length in range(1, ORDER + 2):
        at = ORDER + 1 - length
        ends = ends | raw[at : at + len(ends)].astype(np.uint64) << np.uint64(8 * (length - 1))
        yield length, ends | np.uint64(1 << 8 * length)


def without_first(numbers: np.ndarray, length: int) -> np.ndarray:
    """The sequences one byte shorter at the front."""
    rest = 8 * (length - 1)
    return numbers & np.uint64((1 << rest) - 1) | np.uint64(1 << rest)


def found(table: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of `numbers` in a sorted table, and which of them are there."""
    if not len(table):
        return np.zeros(len(numbers), np.int64), np.zeros(len(numbers), bool)
    at = np.minimum(np.searchsorted(table, numbers), len(table) - 1)
    return at, table[at] == numbers


@dataclass
class ContextTrees:
    """Code lengths in bits under each language's tree, one column a language."""

    languages: list[str]
    known: list[np.ndarray]  # by length: sequences met in learning, sorted
    bits: list[np.ndarray]  # by length: code length of the last byte after the others
    contexts: list[np.ndarray]  # by length: contexts, sorted
    escapes: list[np.ndarray]  # by length: what leaving a context adds to the code in the shorter one
    unseen: np.ndarray  # bits of a byte that no language has met

    def code_lengths(self, texts: list[bytes]) -> np.ndarray:
        """The code length of each whole text in each language."""
        total = np.zeros((len(texts), len(self.languages)))
        raw = np.frombuffer(START + START.join(texts), np.uint8)
        sizes = np.array([len(t) for t in texts], np.int64)
        ends = np.cumsum(sizes + ORDER)
        for start in range(0, len(raw) - ORDER, BLOCK):
            some = raw[start : start + BLOCK + ORDER]
            place = np.arange(start, start + len(some) - ORDER)
            text = np.searchsorted(ends, place, "right")
            inside = place - (ends[text] - sizes[text] - ORDER) < sizes[text]
            total += self._block(some, text, inside, len(texts))
        return total

    def _block(self, raw: np.ndarray, text: np.ndarray, inside: np.ndarray, texts: int) -> np.ndarray:
        total = np.zeros((texts, len(self.languages)))
        numbers = dict(sequences(raw))
        left = np.flatnonzero(inside)

        def add(places: np.ndarray, bits: np.ndarray) -> None:
            for column in range(total.shape[1]):
                total[:, column] += np.bincount(text[places], bits[:, column], texts)

        for length in range(ORDER + 1, 0, -1):
            wanted = numbers[length][left]
            at, hit = found(self.known[length], wanted)
            add(left[hit], self.bits[length][at[hit]])
            left, wanted = left[~hit], wanted[~hit]
            at, hit = found(self.contexts[length], wanted >> np.uint64(8))
            if length > 1:
                add(left[hit], self.escapes[length][at[hit]])
        add(left, np.broadcast_to(self.unseen, (len(left), total.shape[1])))
        return total


def grow_trees(languages: list[str], language: np.ndarray, sequence: np.ndarray, count: np.ndarray) -> ContextTrees:
    """Trees from how often each byte sequence of up to ORDER + 1 bytes ends somewhere in a language's texts."""
    wide = len(languages)
    trees = ContextTrees(languages, [np.zeros(0, np.uint64)], [np.zeros((0, wide))], [np.zeros(0, np.uint64)], [np.zeros((0, wide))], np.zeros(wide))
    lower = None  # of the contexts one byte shorter: their sums, distinct bytes, and table
    for length in range(1, ORDER + 2):
        own = (sequence >> np.uint64(8 * length)) == 1
        known, row = np.unique(sequence[own], return_inverse=True)
        n = np.zeros((len(known), wide))
        np.add.at(n, (row, language[own]), count[own])
        contexts, context = np.unique(known >> np.uint64(8), return_inverse=True)
        seen, distinct = np.zeros((len(contexts), wide)), np.zeros((len(contexts), wide))
        np.add.at(seen, context, n)
        np.add.at(distinct, context, n > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            enter = np.log2(seen + distinct)
            leave = enter - np.log2(distinct)
            met = enter[context] - np.log2(n)
        if length == 1:
            # Escaping from the empty context leaves the bytes not seen, all alike; an
            # empty tree has only those.
            rest = np.log2(np.maximum(1, 256 - distinct))
            escapes = np.where(distinct > 0, leave, 0) + rest
            trees.unseen = escapes[0] if len(escapes) else np.full(wide, 8.0)
            shorter = np.zeros((len(known), wide))
        else:
            below, _ = found(trees.known[-1], without_first(known, length))
            shorter, n_below = trees.bits[-1][below], lower["n"][below]
            excluded = np.zeros((len(contexts), wide))
            np.add.at(excluded, context, np.where(n > 0, n_below, 0))
            under, _ = found(lower["contexts"], without_first(contexts, length - 1))
            sums, kinds = lower["seen"][under], lower["distinct"][under]
            with np.errstate(divide="ignore", invalid="ignore"):
                narrowed = np.log2(sums - excluded + kinds) - np.log2(sums + kinds)
            escapes = np.where(distinct > 0, leave + narrowed, 0)
        trees.bits.append(np.where(n > 0, met, escapes[context] + shorter))
        trees.known.append(known)
        trees.contexts.append(contexts)
        trees.escapes.append(escapes)
        lower = {"n": n, "contexts": contexts, "seen": seen, "distinct": distinct}
    return trees


def learning_sample(docs: DataFrame, per_language: int, characters: int) -> DataFrame:
    """(lang, text) of whole texts to learn from.

    A language gives at most `per_language` documents, chosen by a hash of
    their id, and no more once they hold `characters` characters.
    """
    usable = docs.where(
        (fold_remainder(F.col("doc_id"), FOLDS) != HELD_OUT) & F.col("lang").isNotNull() & (F.col("text") != "")
    )
    # A share of each language's documents, about twice as many as wanted, so that the
    # rows to be sorted stay few however large the table is.
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    shares = usable.groupBy("lang").agg((F.lit(2_000_000 * per_language) / F.count("*")).alias("_share"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "_size")
    chosen = (
        usable.select("lang", "doc_id", F.char_length("text").alias("_size"))
        .join(shares, "lang")
        .where(draw < F.col("_share"))
        .withColumn("_nth", F.row_number().over(order))
        .where(F.col("_nth") <= per_language)
        .withColumn("_before", F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, -1)))
        .where(F.coalesce("_before", F.lit(0)) < characters)
        .select("lang", "doc_id")
        .distinct()
    )
    # At most `per_language` rows a language.
    return usable.select("lang", "doc_id", "text").join(F.broadcast(chosen), ["lang", "doc_id"]).select("lang", "text")


def learn_languages(docs: DataFrame, per_language: int = 1000, characters: int = 2_000_000) -> ContextTrees:
    """Context trees of every language that occurs in `lang`, from a sample of bounded size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
                for _, numbers in sequences(np.frombuffer(START + text.encode(), np.uint8)):
                    known, n = np.unique(numbers, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(known)), pa.array(known.astype(np.int64)), pa.array(n)],
                        ["lang", "sequence", "n"],
                    )

    sample = learning_sample(docs, per_language, characters)
    counts = (
        sample.mapInArrow(count, "lang string, sequence long, n long")
        .groupBy("lang", "sequence")
        .agg(F.sum("n").alias("n"))
        .toArrow()
        .to_pandas()
    )
    language, names = pd.factorize(counts["lang"], sort=True)
    sequence = counts["sequence"].to_numpy(np.int64).astype(np.uint64)
    return grow_trees(list(names), language, sequence, counts["n"].to_numpy(np.int64))


def identify_languages(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred and score.

    The score is the probability of the predicted language among those learnt,
    all equally likely beforehand.  A text that is null or has no letter is
    `und` with score 0, as is every text when nothing was learnt.  Equal texts
    get equal predictions; of languages that code a text equally short, the
    first by name is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        names = pa.array([*trees.languages, UNKNOWN], pa.string())
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                texts = some["text"].to_pylist()
                best, score = np.full(len(texts), len(trees.languages)), np.zeros(len(texts))
                rows = [i for i, text in enumerate(texts) if text is not None]
                if rows and trees.languages:
                    bits = trees.code_lengths([texts[i].encode() for i in rows])
                    least = bits.min(axis=1)
                    best[rows] = bits.argmin(axis=1)
                    score[rows] = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(axis=1)
                columns = [some["doc_id"], some["held_out"], names.take(pa.array(best)), pa.array(score)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "lang_pred", "score"])

    rows = docs.select(
        "doc_id",
        (fold_remainder(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
        F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"),
    )
    return rows.mapInArrow(predict, "doc_id long, held_out boolean, lang_pred string, score double")
