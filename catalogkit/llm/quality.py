"""Document quality by a Bradley-Terry ranking.

Documents get scores such that, over pairs of a preferred and a rejected
document, the chance of the preferred one winning is the logistic function of
the score difference.  Scores are linear in a few statistics of the text, so
fitting is logistic regression on feature differences without an intercept.
The cut between kept and rejected documents is set from quantiles of the
scores of all labelled training documents.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalogkit.llm.tables import fold_remainder, labelled_sample, stored, text_or_empty

SYMBOLS = "*#$%&|<>{}[]=_\\~^@"

#: The score that a document exactly at the cut gets.
CUT_SCORE = 0.7

FOLDS, HELD_OUT = 4, 2


def text_statistics(text: str) -> list[float]:
    """Figures of a whole text that tell prose from junk; all zero for a blank text."""
    tokens = text.split()
    n = len(tokens)
    if not n:
        return [0.0] * 11
    lines = text.split("\n")
    return [
        len(set(tokens)) / n,
        sum(map(str.isupper, tokens)) / n,
        sum(map(operator.eq, tokens, tokens[1:])) / n,
        sum(map(text.count, SYMBOLS)) / n,
        text.count("!") / n,
        (text.count(".") + text.count("?")) / n,
        text.count(",") / n,
        min(len(text) / n, 50.0) / 10,
        1 - len(set(lines)) / len(lines),
        np.log1p(n) / 10,
        len(lines) / n,
    ]


@dataclass(frozen=True)
class Ranking:
    """A fitted linear score: values are centred, scaled and clipped before weighting."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def features(self, rows: np.ndarray) -> np.ndarray:
        z = np.clip((rows - self.centre) / self.scale, -8, 8)
        return np.hstack([z, np.abs(z)])

    def score(self, rows: np.ndarray) -> np.ndarray:
        return self.features(rows) @ self.weights


def fit_ranking(rows: np.ndarray, preferred: np.ndarray, rivals: int = 8, ridge: float = 1e-3) -> Ranking:
    """Fit scores from pairs: each document of the rarer class meets `rivals` of the other.

    With one class only there are no pairs, and every document scores 0.
    """
    good, bad = np.flatnonzero(preferred == 1), np.flatnonzero(preferred == 0)
    width = rows.shape[1] if rows.ndim == 2 else len(text_statistics(""))
    if not len(good) or not len(bad):
        return Ranking(np.zeros(width), np.ones(width), np.zeros(2 * width))
    centre = np.median(rows[good], axis=0)
    spread = np.percentile(rows[good], 90, axis=0) - np.percentile(rows[good], 10, axis=0)
    plain = Ranking(centre, np.maximum(spread, 0.02), np.zeros(2 * width))
    x = plain.features(rows)
    draw = np.random.default_rng(7)
    pairs = max(len(good), len(bad)) if rivals * min(len(good), len(bad)) < max(len(good), len(bad)) \
        else rivals * min(len(good), len(bad))
    difference = x[draw.permutation(np.resize(good, pairs))] - x[draw.permutation(np.resize(bad, pairs))]
    weights = np.zeros(2 * width)
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-np.clip(difference @ weights, -30, 30)))
        gradient = difference.T @ (p - 1) / pairs + ridge * weights
        curvature = (difference * (p * (1 - p))[:, None]).T @ difference / pairs
        step = np.linalg.solve(curvature + ridge * np.eye(2 * width), gradient)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return Ranking(centre, plain.scale, weights)


def _statistics_column():
    @F.pandas_udf("array<double>")
    def statistics(texts: pd.Series) -> pd.Series:
        return texts.map(text_statistics)

    return statistics


def _score_column(ranking: Ranking):
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(ranking.score(np.array([text_statistics(t) for t in texts])))

    return score


def learn_ranking(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> Ranking:
    """Fit on at most `per_class` labelled training documents of each class."""
    train = labels.where(fold_remainder(F.col("doc_id"), FOLDS) != HELD_OUT)
    sample = (
        labelled_sample(docs, train, "quality", per_class)
        .select("doc_id", _statistics_column()("text").alias("x"), "label")
        .orderBy("doc_id")
        .toPandas()
    )
    return fit_ranking(np.array(sample["x"].tolist(), dtype=float), sample["label"].to_numpy())


def _cut(scores: DataFrame, labels: DataFrame) -> float:
    """Midway between the scores that nearly all preferred and nearly no rejected documents reach."""
    train = labels.where(
        (fold_remainder(F.col("doc_id"), FOLDS) != HELD_OUT) & F.col("quality").isin(0, 1)
    ).select("doc_id", "quality")
    ends = scores.join(train, "doc_id").agg(
        F.percentile_approx(F.when(F.col("quality") == 1, F.col("raw")), 0.01, 10000).alias("low"),
        F.percentile_approx(F.when(F.col("quality") == 0, F.col("raw")), 0.99, 10000).alias("high"),
    ).first()
    known = [x for x in (ends["low"], ends["high"]) if x is not None]
    return sum(known) / len(known) if len(known) == 2 else float("-inf")


def calibrated(raw: Column, cut: float) -> Column:
    """A score in 0 to 1 that equals `CUT_SCORE` at the cut; 1 where nothing was learnt."""
    if cut == float("-inf"):
        return F.lit(1.0)
    shift = float(np.log(CUT_SCORE / (1 - CUT_SCORE)))
    return 1 / (1 + F.exp(-(raw - F.lit(cut) + F.lit(shift))))


def score_quality(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> DataFrame:
    """Every document's quality: doc_id, held_out, score (0 to 1), predicted (1 from 0.7 on).

    `labels` holds (doc_id, quality); documents whose fold is held out teach
    nothing.  One row per input row, repeated rows included; null and empty
    texts are scored as blank ones.  Without labels of both classes every
    document scores 1.
    """
    ranking = learn_ranking(docs, labels, per_class)
    raw = stored(
        docs.select("doc_id", _score_column(ranking)(text_or_empty()).alias("raw")), "quality-scores"
    )
    score = calibrated(F.col("raw"), _cut(raw, labels))
    return raw.select(
        "doc_id",
        (fold_remainder(F.col("doc_id"), FOLDS) == HELD_OUT).alias("held_out"),
        score.alias("score"),
        (score >= CUT_SCORE).cast("int").alias("predicted"),
    )


def keep_quality(docs: DataFrame, labels: DataFrame, per_class: int = 2000) -> DataFrame:
    """The rows of `docs` whose quality score is 0.7 or more, with all their columns."""
    ranking = learn_ranking(docs, labels, per_class)
    score = _score_column(ranking)
    cut = _cut(docs.select("doc_id", score(text_or_empty()).alias("raw")), labels)
    if cut == float("-inf"):
        return docs
    return docs.where(score(text_or_empty()) >= F.lit(cut))
