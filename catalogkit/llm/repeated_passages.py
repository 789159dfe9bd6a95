"""Removal of passages that repeat, found by level-wise doubling.

A passage can only repeat if its parts do.  The corpus is first searched for
repeated runs of half the window length; only windows around such runs are
extended to the full length and compared.  Of the short runs it is enough to
count one in each window, that with the least hash: equal windows choose equal
runs.  The repeated ones go into a bit filter of fixed size, which lets every
true candidate through, and by chance some others, which the comparison of full
windows then sorts out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogkit.llm.grams import joined, run_hashes, sliding_min, word_hashes
from catalogkit.llm.tables import DOCUMENT_COLUMNS, text_or_empty, words

PAGE_BITS = 1 << 15


def _least_runs(hashed: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the runs of half a window, and for each window the least of them."""
    runs = run_hashes(hashed, window // 2)
    return runs, sliding_min(runs, window - window // 2 + 1)


def repeated_runs(docs: DataFrame, window: int, filter_bits: int) -> np.ndarray:
    """A bit filter of the runs of half a window that occur more than once in the corpus."""

    @F.pandas_udf("array<bigint>")
    def chosen(hashes: pd.Series) -> pd.Series:
        def one(hashed: np.ndarray) -> np.ndarray | None:
            if len(hashed) < window:
                return None
            runs, least = _least_runs(hashed.view(np.uint64), window)
            return runs[np.isin(runs, least)].view(np.int64)

        return hashes.map(one)

    repeated = (
        docs.select(F.explode(chosen(word_hashes(text_or_empty()))).alias("run"))
        .groupBy("run")
        .count()
        .where("count > 1")
        .select(F.shiftrightunsigned("run", 64 - filter_bits).alias("bit"))
    )
    pages = (
        repeated.groupBy((F.col("bit") / PAGE_BITS).cast("bigint").alias("page"))
        .agg(F.bitmap_construct_agg(F.col("bit") % PAGE_BITS).alias("bits"))
        .collect()
    )
    bits = np.zeros((max(1, (1 << filter_bits) // PAGE_BITS), PAGE_BITS // 8), np.uint8)
    for row in pages:
        bits[row["page"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.reshape(-1)


def _windows(hashed: np.ndarray, window: int, bits: np.ndarray, filter_bits: int) -> np.ndarray:
    """The hash of each window whose half repeats somewhere, by its start; 0 for the others."""
    if len(hashed) < window:
        return np.zeros(0, np.uint64)
    runs, least = _least_runs(hashed.view(np.uint64), window)
    at = least >> np.uint64(64 - filter_bits)
    inside = bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1
    half = window // 2
    whole = joined(runs[: len(runs) - half], runs[half:])[: len(least)]
    return np.where(inside == 1, whole | np.uint64(1), np.uint64(0))


def _kept_stretches(starts: np.ndarray, count: int, window: int) -> np.ndarray:
    """The stretches of words that no removed window covers, as first word << 32 | length."""
    edges = np.zeros(count + 2, np.int64)
    np.add.at(edges, starts + 1, 1)
    np.add.at(edges, starts + 1 + window, -1)
    keep = np.concatenate([[0], np.cumsum(edges)[1:-1] == 0, [0]]).astype(np.int8)
    turns = np.flatnonzero(np.diff(keep))
    return turns[::2] << 32 | (turns[1::2] - turns[::2])


def remove_repeats(docs: DataFrame, window: int = 20, filter_bits: int = 27) -> DataFrame:
    """Drop each word of a window of words that also starts earlier in the corpus.

    Earlier means in a document with a smaller doc_id, or further ahead in the
    same one; null ids come first, and rows that share an id count as one
    document.  `window` must be even.  Windows are judged on the input, not on
    what is left of it.  Returns the columns of documents that `docs` has, with
    text as the kept words joined by single spaces, or as it was where all are
    kept, beside n_words and n_removed; one row per input row.  A null text
    becomes empty.

    `filter_bits` is the size of the filter as a power of two.  A fuller filter
    lets more candidates through and never changes the result.
    """
    bits = repeated_runs(docs, window, filter_bits)

    @F.pandas_udf("array<bigint>")
    def candidates(hashes: pd.Series) -> pd.Series:
        def one(hashed: np.ndarray) -> np.ndarray | None:
            found = np.unique(_windows(hashed, window, bits, filter_bits))
            found = found[found != 0].view(np.int64)
            return found if len(found) else None

        return hashes.map(one)

    @F.pandas_udf("array<bigint>")
    def kept(hashes: pd.Series, first_here: pd.Series) -> pd.Series:
        def one(hashed: np.ndarray, first: np.ndarray | None) -> np.ndarray | None:
            found = _windows(hashed, window, bits, filter_bits)
            if not found.any():
                return None
            _, opening = np.unique(found, return_index=True)
            removed = found != 0
            stays = opening[np.isin(found[opening], np.asarray(first if first is not None else [], np.int64).view(np.uint64))]
            removed[stays] = False
            starts = np.flatnonzero(removed)
            return _kept_stretches(starts, len(hashed), window) if len(starts) else None

        return pd.Series([one(h, f) for h, f in zip(hashes, first_here, strict=True)], dtype=object)

    order = F.coalesce(F.col("doc_id"), F.lit(-(1 << 63)))
    first = (
        docs.select(order.alias("_id"), F.explode(candidates(word_hashes(text_or_empty()))).alias("_window"))
        .groupBy("_window")
        .agg(F.min("_id").alias("_id"))
        .groupBy("_id")
        .agg(F.collect_list("_window").alias("_first"))
    )
    columns = [c for c in docs.columns if c in DOCUMENT_COLUMNS and c != "text"]
    marked = (
        docs.select(*columns, text_or_empty().alias("text"), order.alias("_id"))
        .join(first.hint("shuffle_hash"), "_id", "left")
        .withColumn("_kept", kept(word_hashes(F.col("text")), F.col("_first")))
    )
    return marked.select(*columns, "text", words(F.col("text")).alias("_words"), "_kept").select(
        *columns,
        F.when(F.col("_kept").isNull(), F.col("text"))
        .otherwise(_kept_text(F.col("_words"), F.col("_kept"))).alias("text"),
        F.size("_words").cast("long").alias("n_words"),
        F.when(F.col("_kept").isNull(), F.lit(0)).otherwise(
            F.size("_words") - F.aggregate("_kept", F.lit(0), lambda n, s: n + s.bitwiseAND(0xFFFFFFFF).cast("int"))
        ).cast("long").alias("n_removed"),
    )


def _kept_text(tokens: Column, stretches: Column) -> Column:
    parts = F.transform(
        stretches,
        lambda s: F.slice(tokens, F.shiftright(s, 32).cast("int") + 1, s.bitwiseAND(0xFFFFFFFF).cast("int")),
    )
    return F.array_join(F.flatten(parts), " ")
