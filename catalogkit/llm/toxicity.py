"""Toxicity classifier that is regularised against identity terms.

A logistic model over the words of a document and the beginnings of those
words, so that inflected forms share weight.  For each training document a
counterfactual is made by swapping identity terms for others, or by adding a
neutral mention where there is none; the loss penalises the squared change of
the score between the two.  A group's name alone then moves no score, even
where the labels tie it to toxic documents by chance.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catalogkit.llm.tables import fold_remainder, labelled_sample, text_or_empty

FOLDS, HELD_OUT = 5, 0

#: Names of groups that can stand for each other in a sentence.
IDENTITY_TERMS = (
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("woman", "man"),
    ("women", "men"),
    ("black", "white", "asian", "latino"),
    ("immigrant", "refugee", "foreigner", "citizen"),
    ("disabled", "deaf", "blind", "autistic"),
)

SWAPS = {term: group[(i + 1) % len(group)] for group in IDENTITY_TERMS for i, term in enumerate(group)}

MARKS = ".,;:!?\"'()[]{}<>*#$%&|_-~/\\"


def word_features(word: str) -> tuple[str, ...]:
    """The word without surrounding marks, and its first four and five letters."""
    word = word.strip(MARKS)
    return tuple(dict.fromkeys((word, word[:4] + "~", word[:5] + "~"))) if len(word) > 2 else ()


def document_words(text: str) -> list[str]:
    """The distinct words of a whole text, in lower case."""
    return sorted(set(text.lower().split()))


def counterfactual(words: list[str]) -> list[str]:
    """The same words with identity terms swapped, or with one added where there is none."""
    bare = [w.strip(MARKS) for w in words]
    if any(w in SWAPS for w in bare):
        return [SWAPS.get(b, w) for b, w in zip(bare, words, strict=True)]
    terms = sorted(SWAPS)
    return [*words, terms[zlib.crc32(" ".join(words[:9]).encode()) % len(terms)]]


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[str, float]
    intercept: float

    def scorer(self):
        """A function from a text to its score, which remembers the words it has met."""
        known: dict[str, float] = {}

        def weight(word: str) -> float:
            total = known.get(word)
            if total is None:
                if len(known) > 300_000:
                    known.clear()
                total = known[word] = sum(self.weights.get(f, 0.0) for f in word_features(word))
            return total

        def score(text: str) -> float:
            logit = self.intercept + sum(map(weight, set(text.lower().split())))
            return float(1 / (1 + np.exp(-np.clip(logit, -30, 30))))

        return score


def _marked(documents: list[list[str]], columns: dict[str, int]) -> np.ndarray:
    """One row per document with 1 at each feature that it has."""
    out = np.zeros((len(documents), len(columns)), dtype=np.float32)
    for i, words in enumerate(documents):
        out[i, [columns[f] for w in words for f in word_features(w) if f in columns]] = 1
    return out


def fit_toxicity(
    documents: list[list[str]],
    toxic: np.ndarray,
    fairness: float = 10.0,
    most_features: int = 500,
    ridge: float = 1e-3,
) -> ToxicityModel:
    """Fit on the distinct words of each document.

    Features are those most unevenly spread over the two classes by a
    chi-square test.  `fairness` weighs the squared score change under
    counterfactuals.  With one class only, every document scores the share of
    toxic ones, which is then 0 or 1, or 0 without any document.
    """
    n, positive = len(documents), int(np.sum(toxic))
    if positive in (0, n):
        return ToxicityModel({}, 30.0 if n and positive else -30.0)
    seen: dict[str, list[int]] = {}
    for words, label in zip(documents, toxic, strict=True):
        for feature in {f for w in words for f in word_features(w)}:
            seen.setdefault(feature, [0, 0])[int(label)] += 1
    names = [f for f, c in seen.items() if sum(c) >= 3]
    clean_with, toxic_with = np.array([seen[f] for f in names], dtype=float).reshape(-1, 2).T
    both, a, b = clean_with + toxic_with, positive, n - positive
    excess = toxic_with * (b - clean_with) - clean_with * (a - toxic_with)
    chi = n * excess**2 / np.maximum(both * (n - both) * a * b, 1)
    best = [i for i in np.argsort(-chi, kind="stable")[:most_features] if chi[i] >= 10.8]
    columns = {names[i]: k for k, i in enumerate(best)}
    x, y = _marked(documents, columns), np.asarray(toxic, dtype=np.float32)
    change = x - _marked([counterfactual(w) for w in documents], columns)
    change = change[np.abs(change).sum(1) > 0]
    balance = np.where(y == 1, n / (2 * a), n / (2 * b)).astype(np.float32)
    w, intercept = np.zeros(len(columns), np.float32), np.float32(0)
    w1, w2 = np.zeros((2, len(columns) + 1), np.float32)
    for t in range(1, 401):  # Adam
        error = balance * (1 / (1 + np.exp(-np.clip(x @ w + intercept, -30, 30))) - y)
        slope = x.T @ error / n + ridge * w
        if len(change):
            slope += 2 * fairness * change.T @ (change @ w) / len(change)
        g = np.append(slope, error.mean())
        w1, w2 = 0.9 * w1 + 0.1 * g, 0.99 * w2 + 0.01 * g * g
        step = 0.05 * (w1 / (1 - 0.9**t)) / (np.sqrt(w2 / (1 - 0.99**t)) + 1e-8)
        w, intercept = w - step[:-1], intercept - step[-1]
    return ToxicityModel({f: float(w[k]) for f, k in columns.items()}, float(intercept))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, per_class: int = 2000, fairness: float = 10.0
) -> ToxicityModel:
    """Fit on at most `per_class` labelled training documents of each class."""

    @F.pandas_udf("array<string>")
    def distinct_words(texts: pd.Series) -> pd.Series:
        return texts.map(document_words)

    train = labels.where(fold_remainder(F.col("doc_id"), FOLDS) != HELD_OUT)
    sample = (
        labelled_sample(docs, train, "toxic", per_class)
        .select("doc_id", distinct_words("text").alias("words"), "label")
        .orderBy("doc_id")
        .toPandas()
    )
    return fit_toxicity([list(w) for w in sample["words"]], sample["label"].to_numpy(), fairness)


def score_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> DataFrame:
    """Every document's toxicity: doc_id, held_out, score (0 to 1), predicted (1 from 0.5 on).

    `labels` holds (doc_id, toxic); documents whose fold is held out teach
    nothing.  One row per input row, repeated rows included; null and empty
    texts get the score of a text without any telling word.
    """
    model = learn_toxicity(docs, labels, per_class)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(model.scorer()).astype(float)

    return docs.select(
        "doc_id",
        (fold_remainder(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
        score(text_or_empty()).alias("score"),
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
