"""Bounded samples of labelled documents for fitting the classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label_col: str, rows: int, learn: Column | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """At most ``rows`` labelled documents: (id, text, label), label 0 or 1.

    ``learn`` says which rows of ``labels`` may be used.  The choice follows a
    hash of the id, so it is the same on every run.  Only the chosen ids, whose
    number is bounded, are sent to the scan of the documents.
    """
    usable = labels.filter(F.col(label_col).isin(0, 1))
    usable = usable if learn is None else usable.filter(learn)
    chosen = (usable.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
              .orderBy(F.xxhash64("id"), "id").limit(rows))
    return (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
            .join(F.broadcast(chosen), "id"))


def fold(id_col: str, folds: int) -> Column:
    """The id's fold: crc32 of its decimal text, modulo the number of folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def best_cut(scores: np.ndarray, labels: np.ndarray) -> float:
    """The threshold with the best balanced accuracy, in the middle of its gap."""
    order = np.argsort(scores, kind="stable")
    scores, labels = scores[order], labels[order]
    ones, zeros = max(labels.sum(), 1), max((1 - labels).sum(), 1)
    gain = np.cumsum((1 - labels) / zeros - labels / ones)
    gain[:-1][scores[1:] == scores[:-1]] = -np.inf
    at = int(np.argmax(gain))
    return float((scores[at] + scores[min(at + 1, len(scores) - 1)]) / 2)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 25) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton's method; the last weight is the intercept."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    ridge = np.diag([penalty] * (len(w) - 1) + [1e-6])
    for _ in range(steps):
        p = sigmoid(x @ w)
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
    return w
