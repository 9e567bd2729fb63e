"""Text quality: a linear support-vector machine on naive-Bayes-weighted n-gram indicators."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tessera.llm.ngrams import DIMS, dense, labelled_sample, presence


@dataclass
class QualityModel:
    """``sigmoid(slope * (x . weights / sqrt(|x|) + bias) + shift)`` of a presence row ``x``."""

    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, rows: np.ndarray) -> np.ndarray:
        return rows @ self.weights / np.sqrt(np.maximum(rows.sum(axis=1), 1)) + self.bias

    def scores(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.margins(rows) + self.shift, -30, 30)))


def count(rows: list[np.ndarray]) -> np.ndarray:
    return sum((np.bincount(row, minlength=DIMS) for row in rows), np.zeros(DIMS))


def fit_hinge(rows: list[np.ndarray], signs: np.ndarray, cost: float, epochs: int, seed: int = 7) -> QualityModel:
    """Scale indicators by the classes' log-count ratio and fit a linear L2-regularised hinge-loss model.

    Dual coordinate descent: each step solves for one row's multiplier exactly
    and corrects the weights by that row.
    """
    good, bad = (1 + count([row for row, sign in zip(rows, signs, strict=True) if sign == side]) for side in (1, -1))
    ratio = np.log(good / good.sum()) - np.log(bad / bad.sum())
    values = [ratio[row] / np.sqrt(max(len(row), 1)) for row in rows]
    norms = np.array([v @ v + 1 for v in values])
    weights, bias, alpha = np.zeros(DIMS), 0.0, np.zeros(len(rows))
    random = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            gradient = signs[i] * (values[i] @ weights[rows[i]] + bias) - 1
            new = min(max(alpha[i] - gradient / norms[i], 0.0), cost)
            if step := (new - alpha[i]) * signs[i]:
                weights[rows[i]] += step * values[i]
                bias += step
                alpha[i] = new
    return QualityModel((weights * ratio).astype(np.float32), bias)


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = 12_000, cost: float = 1.0, epochs: int = 12,
                id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> QualityModel:
    """Learn to tell label 1 from label 0 on at most ``rows`` labelled documents.

    A fifth of them is held back to turn margins into probabilities.  Labels
    other than 0 and 1 are not used; without both classes every text scores the
    share of label 1 (0.5 when there are no labels).
    """
    found, marks = labelled_sample(docs, labels.where(labels[label_col].isin(0, 1)), rows, id_col, text_col, label_col)
    signs = np.where(np.array(marks, int) == 1, 1.0, -1.0) if marks else np.zeros(0)
    held = np.arange(len(signs)) % 5 == 0
    if len(set(signs[held])) < 2 or len(set(signs[~held])) < 2:
        share = (np.sum(signs > 0) + 1) / (len(signs) + 2)
        return QualityModel(np.zeros(DIMS, np.float32), 0.0, 0.0, float(np.log(share / (1 - share))))
    model = fit_hinge([found[i] for i in np.flatnonzero(~held)], signs[~held], cost, epochs)
    margins = np.concatenate([model.margins(dense([found[i]])) for i in np.flatnonzero(held)])
    target = (signs[held] > 0).astype(float)
    x, line = np.stack([margins, np.ones_like(margins)]), np.array([1.0, 0.0])
    for _ in range(50):  # Newton steps of a logistic fit
        p = 1 / (1 + np.exp(-np.clip(line @ x, -30, 30)))
        line -= np.linalg.solve((x * (p * (1 - p) + 1e-6)) @ x.T + 0.1 * np.eye(2), x @ (p - target) + 0.1 * (line - [1.0, 0.0]))
    model.slope, model.shift = map(float, line)
    return model


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", out: str = "score") -> DataFrame:
    """Add ``out``: how likely the whole text is of quality 1, from 0 to 1.  A null text scores as the empty text.

    An existing column ``out`` is replaced.
    """
    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([model.scores(found) for found in presence(texts)] or [np.zeros(0)]), pa.float64())

    return docs.withColumn(out, score(text_col))
