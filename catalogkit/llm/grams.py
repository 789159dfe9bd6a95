"""Hashes of word runs, computed on whole documents at once with numpy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from catalogkit.llm.tables import words


def word_hashes(text: Column) -> Column:
    """A 64-bit hash of each word of a text, in order."""
    return F.transform(words(text), lambda word: F.xxhash64(word))


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hashes of runs that consist of a left and a right part."""
    mixed = left * np.uint64(0x9E3779B97F4A7C15) + right * np.uint64(0xC2B2AE3D27D4EB4F)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def run_hashes(hashed: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of `length` words, by its start; runs double from single words."""
    if length == 1:
        return hashed
    half = length // 2
    runs = run_hashes(hashed, half)
    runs = joined(runs[: max(0, len(runs) - half)], runs[half:])
    return joined(runs[:-1], hashed[length - 1 :]) if length % 2 and len(runs) else runs


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each `width` neighbouring values."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[: max(0, len(values) - step)], values[step:])
        span += step
    return values
