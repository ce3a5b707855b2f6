"""Text quality by naive Bayes support vectors.

A document is the set of its character n-grams and repeated-word runs, hashed
to a fixed number of features.  Each indicator is scaled by how much more
often it occurs in good than in bad documents (the log-count ratio), then a
linear model with hinge loss is fitted by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skillscope.llm.labelled import fit_logistic, sigmoid
from skillscope.llm.text_batches import WordHasher, text_chunks

SAMPLE_ROWS = 12_000
FEATURE_BITS = 16
GRAMS = (2, 3, 4)
LONGEST_RUN = 4


def indicators(data: np.ndarray, words: np.ndarray, spread: np.ndarray) -> np.ndarray:
    """The feature numbers of one text, each once.  ``spread`` is scratch space of feature size."""
    found = []
    code = np.zeros(len(data), np.uint32)
    for n in range(1, max(GRAMS) + 1):
        if len(data) >= n:
            code = code[:len(data) - n + 1] * np.uint32(256) + data[n - 1:]
            if n in GRAMS:
                found.append((code * np.uint32(2654435761) + np.uint32(n * 40503)) >> np.uint32(32 - FEATURE_BITS))
    same = words[1:] == words[:-1]
    for n in range(2, LONGEST_RUN + 1):
        if same.any():
            found.append(np.array([n], np.uint32))
        same = same[1:] & same[:-1]
    if not found:
        return np.zeros(0, np.uint32)
    found = np.concatenate(found)
    place = np.arange(len(found), dtype=np.uint32)
    spread[found] = place
    return found[spread[found] == place]


@dataclass(frozen=True)
class Model:
    """A linear classifier of rows of scaled indicators, each row of length one."""

    weights: np.ndarray
    squares: np.ndarray
    intercept: float

    def margin(self, row: np.ndarray) -> float:
        """Positive for good texts; a text without features has the intercept alone."""
        length = np.sqrt(self.squares[row].sum())
        return float(self.weights[row].sum() / max(length, 1e-12) + self.intercept)


def fit_support_vectors(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, passes: int = 10) -> Model:
    """Fit the classifier.

    Indicators are scaled by the smoothed log-count ratio, rows to unit
    length.  Dual coordinate descent then solves the hinge-loss problem.
    """
    size = 1 << FEATURE_BITS
    counts = [np.ones(size), np.ones(size)]
    for row, label in zip(rows, labels, strict=True):
        counts[int(label)][row] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    signs = np.where(labels > 0, 1.0, -1.0)
    norms = [max(np.sqrt((ratio[row] ** 2).sum()), 1e-12) for row in rows]
    limit = np.where(labels > 0, cost * len(labels) / 2 / max(labels.sum(), 1), cost * len(labels) / 2 / max((1 - labels).sum(), 1))
    w, dual, order = np.zeros(size + 1), np.zeros(len(rows)), np.random.default_rng(7)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            x = ratio[rows[i]] / norms[i]
            slope = signs[i] * (x @ w[rows[i]] + w[size]) - 1
            new = min(max(dual[i] - slope / 2, 0.0), limit[i])  # x has length 1, the intercept adds 1
            if new != dual[i]:
                step = (new - dual[i]) * signs[i]
                w[rows[i]] += step * x
                w[size] += step
                dual[i] = new
    return Model(w[:size] * ratio, ratio ** 2, float(w[size]))


def _rows(batch: pa.RecordBatch, column: int, hasher: WordHasher, spread: np.ndarray) -> Iterator[np.ndarray]:
    for _, data, offsets in text_chunks(batch.column(column)):
        words, starts = hasher(data, offsets)
        for i in range(len(offsets) - 1):
            yield indicators(data[offsets[i]:offsets[i + 1]], words[starts[i]:starts[i + 1]], spread)


def _sample_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher, spread = WordHasher(), np.zeros(1 << FEATURE_BITS, np.uint32)
    for batch in batches:
        found = [row.astype(np.uint16).tobytes() for row in _rows(batch, 0, hasher, spread)]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary()), batch.column(1)], ["features", "label"])


def score_quality(docs: DataFrame, sample: DataFrame, cut: float = 0.7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every document's quality from 0 to 1: rows (id_col, score).

    ``sample`` holds the labelled documents to learn from (id, text, label), a
    bounded number.  The classifier's own boundary has the score ``cut``.
    Null and empty texts have no features and get the model's base score.
    Without labels of both kinds every score is ``cut``.
    """
    fitted = sample.select("text", "label").mapInArrow(_sample_rows, "features binary, label int").collect()
    labels = np.array([r["label"] for r in fitted], float)
    base = float(np.log(cut / (1 - cut)))
    model = None
    if len(labels) and 0 < labels.mean() < 1:
        rows = [np.frombuffer(r["features"], np.uint16) for r in fitted]
        fit = fit_support_vectors(rows, labels)
        margins = np.array([fit.margin(row) for row in rows])
        model = fit, abs(float(fit_logistic(margins[:, None], labels)[0]))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, spread = WordHasher(), np.zeros(1 << FEATURE_BITS, np.uint32)
        for batch in batches:
            if model:
                margins = np.array([model[0].margin(row) for row in _rows(batch, 1, hasher, spread)])
                scores = sigmoid(model[1] * margins + base)
            else:
                scores = np.full(batch.num_rows, cut)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [id_col, "score"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(judge, f"`{id_col}` {kind}, score double")
