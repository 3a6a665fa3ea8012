"""Quality classifier learned from preference pairs (Bradley-Terry model).

A good text is preferred to a bad one.  The model gives each text a worth
``w . x`` such that the chance of ``a`` being preferred to ``b`` is
``1 / (1 + exp(-w . (a - b)))``; ``w`` is fitted by logistic loss on the
feature differences of such pairs.  A cut at a quantile of the worths of the
labelled texts then turns worth into a verdict: the quantile that agrees best
with the labels.  Scores run from 0 to 1 and reach ``THRESHOLD`` at the cut.

Features are shares and means over the whole text, so its length, language
and origin hardly matter.  A null or empty text has all features 0 and is
scored like any other.  Without labels of both kinds nothing speaks against
a text, and all score ``THRESHOLD``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tripmart.llm.line_rules import SYMBOLS, repeated_words
from tripmart.llm.texts import add_text_columns, distinct_by_text, sums_by_text, words_of

THRESHOLD = 0.7
# At most this many labelled texts are used for fitting, chosen by a hash of their id.
MAX_LABELLED = 20_000
PAIRS = 100_000

FEATURES = (
    "symbols per word",
    "capitals per character",
    "bars per word",
    "share of words equal to the word before",
    "share of words in repeated windows",
    "share of distinct words, by length",
    "mean word length",
    "sentence ends per word",
)


def features(texts: pa.Array) -> np.ndarray:
    """One row of ``FEATURES`` per text."""
    words = words_of(texts)
    n = np.maximum(words.counts, 1)
    count = lambda pattern: np.asarray(pc.count_substring_regex(texts, pattern)).astype(np.int64)
    chars = np.asarray(pc.utf8_length(words.vocab)).astype(np.int64)[words.codes]
    total = sums_by_text(chars, words.starts)
    same = np.concatenate(([False], np.diff(words.codes) == 0)) if len(words.codes) else np.zeros(0, bool)
    same[words.starts[:-1][words.counts > 0]] = False
    distinct = distinct_by_text(words.codes, words.starts, len(words.vocab))
    return np.column_stack(
        [
            np.minimum(count(SYMBOLS) / n, 3),
            count(r"\p{Lu}") / np.maximum(total, 1),
            np.minimum(count(r"\|") / n, 1),
            sums_by_text(same.astype(np.int64), words.starts) / n,
            repeated_words(words) / n,
            np.log1p(distinct) / np.log1p(n),
            np.minimum(total / n, 20) / 10,
            np.minimum(count(r"[.!?]") / n, 2),
        ]
    )


@dataclass(frozen=True)
class PairwiseModel:
    """Worth ``(features - mean) . weights``; ``cut`` is the worth that scores ``THRESHOLD``."""

    mean: np.ndarray
    weights: np.ndarray
    cut: float

    def score(self, x: np.ndarray) -> np.ndarray:
        over = np.clip((x - self.mean) @ self.weights - self.cut, -30, 30)
        score = 1 / (1 + np.exp(-over) * (1 - THRESHOLD) / THRESHOLD)
        return np.where(over >= 0, np.maximum(score, THRESHOLD), np.minimum(score, np.nextafter(THRESHOLD, 0)))


def fit_pairs(x: np.ndarray, good: np.ndarray, steps: int = 300, seed: int = 7) -> PairwiseModel:
    """The model of labelled feature rows; ``good`` marks the preferred kind."""
    if not good.any() or good.all():
        return PairwiseModel(np.zeros(len(FEATURES)), np.zeros(len(FEATURES)), 0.0)
    mean, spread = x.mean(0), x.std(0) + 1e-6
    z = (x - mean) / spread
    rng = np.random.default_rng(seed)
    difference = z[rng.choice(np.flatnonzero(good), PAIRS)] - z[rng.choice(np.flatnonzero(~good), PAIRS)]
    w, speed = np.zeros(z.shape[1]), np.zeros(z.shape[1])
    for _ in range(steps):
        gradient = difference.T @ (1 / (1 + np.exp(difference @ w))) / PAIRS - 1e-3 * w
        speed = 0.9 * speed + 0.3 * gradient
        w += speed
    worth = z @ w
    order = np.argsort(worth)
    # Agreement with the labels if the k texts of least worth are called bad.
    right = np.concatenate(([0], np.cumsum(~good[order]))) / (~good).sum()
    right += np.concatenate((np.cumsum(good[order][::-1])[::-1], [0])) / good.sum()
    k = int(np.argmax(right))
    cut = (worth[order[max(k - 1, 0)]] + worth[order[min(k, len(order) - 1)]]) / 2
    return PairwiseModel(mean, w / spread, float(cut))


def fit_quality(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality"
) -> PairwiseModel:
    """Fit on at most ``MAX_LABELLED`` texts of ``docs`` that ``labels`` marks 1 (good) or 0 (bad).

    The sample is chosen by a hash of the key, so it is the same in every run.
    """
    chosen = (
        labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull())
        .select(F.col(key), F.col(label).cast("int").alias("_label"))
        .orderBy(F.xxhash64(key), key, "_label")
        .limit(MAX_LABELLED)
    )
    rows = docs.select(key, text).join(F.broadcast(chosen), key).select(F.col(text).alias("text"), "_label")
    found = T.StructType([T.StructField("_features", T.ArrayType(T.DoubleType()))])
    made = add_text_columns(rows, "text", found, lambda: lambda texts: {"_features": list(features(texts))})
    table = made.select("_features", "_label").toArrow()
    x = np.asarray(table["_features"].combine_chunks().flatten()).reshape(-1, len(FEATURES))
    return fit_pairs(x, np.asarray(table["_label"]) == 1)


SCORE = T.StructType([T.StructField("score", T.DoubleType()), T.StructField("predicted", T.IntegerType())])


def score_quality(docs: DataFrame, model: PairwiseModel, text: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``THRESHOLD`` on)."""

    def compute(texts: pa.Array) -> dict:
        score = model.score(features(texts))
        return {"score": score, "predicted": (score >= THRESHOLD).astype(np.int32)}

    return add_text_columns(docs, text, SCORE, lambda: compute)


def keep_good(docs: DataFrame, model: PairwiseModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that the model calls good, unchanged."""
    hidden = T.StructType([T.StructField("_good", T.BooleanType())])
    good = lambda texts: {"_good": model.score(features(texts)) >= THRESHOLD}
    return add_text_columns(docs, text, hidden, lambda: good).where(F.col("_good")).drop("_good")
