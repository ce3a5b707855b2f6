"""Whitening embeddings with refined principal components.

Entries become whole numbers of a fixed grid, so sums over any partitioning
are exact.  Spark adds up the covariance over all rows; only that matrix, whose
size is the square of the vectors' length, comes to one place.  Its
eigenvectors are found in single precision and then corrected by iterations
made of matrix products in extended precision, each of which squares the error
(Ogita and Aishima).  Those corrections divide by gaps between eigenvalues, so
eigenvalues that lie too close together are settled inside their common
subspace by a small eigenproblem of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GRID = 1024
SHIFT = 100_000
COMPONENTS = 8
LARGEST = 1 << 40


def clusters(values: np.ndarray, gap: float) -> list[np.ndarray]:
    """Positions of values that hang together by steps of at most ``gap``, two or more at a time."""
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > gap) + 1
    return [part for part in np.split(order, cuts) if len(part) > 1]


def refined_eigenvectors(matrix: np.ndarray, most: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix.

    Starts from a single-precision solution.  Eigenvectors of equal
    eigenvalues are any orthonormal basis of their subspace.
    """
    a = matrix.astype(np.longdouble)
    scale = np.abs(a).max(initial=0) or np.longdouble(1)
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    one = np.eye(len(a), dtype=np.longdouble)
    norm = np.sqrt((a * a).sum())
    for _ in range(most):
        lack = one - x.T @ x
        seen = x.T @ (a @ x)
        # Rounding must not turn two vectors by different angles.
        lack, seen = (lack + lack.T) / 2, (seen + seen.T) / 2
        values = np.diag(seen) / (1 - np.diag(lack))
        beside = seen - np.diag(values)
        close = 2 * (np.sqrt((beside * beside).sum()) + norm * np.sqrt((lack * lack).sum()))
        gaps = values[None, :] - values[:, None]
        apart = np.abs(gaps) > close
        step = np.where(apart, (seen + values[None, :] * lack) / np.where(apart, gaps, 1), lack / 2)
        x = x + x @ step
        for own in clusters(values, close):
            # Shifted by their mean, the cluster's eigenvalues differ visibly again.
            basis = x[:, own]
            inner = basis.T @ (a @ basis - values[own].mean() * basis)
            size = np.abs(inner).max()
            if size > 0:
                x[:, own] = basis @ np.linalg.eigh(((inner + inner.T) / (2 * size)).astype(np.float64))[1]
        if np.abs(step).max() < 1e-17:
            break
    x = x / np.sqrt((x * x).sum(axis=0))
    values = (x * (a @ x)).sum(axis=0) * scale
    order = np.argsort(-values, kind="stable")
    return values[order].astype(np.float64), x[:, order].astype(np.float64)


def usable(vector: str, length: int | None = None) -> Column:
    """Whether a vector has only finite entries (and the given length)."""
    fine = F.col(vector).isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(fine if length is None else fine & (F.size(vector) == length), F.lit(False))


def on_grid(column: pa.Array, grid: int, shift: int) -> np.ndarray:
    """Vectors of one length as rows of whole numbers."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return (np.clip(np.floor(flat * grid), -LARGEST, LARGEST).astype(np.int64) + shift).reshape(len(column), -1)


def _summed(rows: DataFrame, values: Callable[[np.ndarray], np.ndarray], kind: str, grid: int, shift: int) -> np.ndarray:
    """The sum over all rows of an array computed from each batch of vectors, as one flat array."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                found = values(on_grid(batch.column(0), grid, shift)).ravel()
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), pa.array(total)], ["at", "value"])

    sums = rows.mapInArrow(partial, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return sums.toPandas().sort_values("at")["value"].to_numpy()


def squared_length(rows: np.ndarray) -> list[int]:
    """The exact squared length of rows of whole numbers."""
    if np.abs(rows).max(initial=0) ** 2.0 * rows.shape[1] < 2.0 ** 62:
        return (rows * rows).sum(axis=1).tolist()
    wide = rows.astype(object)
    return (wide * wide).sum(axis=1).tolist()


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS, id_col: str = "vec_id", vector_col: str = "embedding",
                   grid: int = GRID, shift: int = SHIFT) -> DataFrame:
    """Project vectors on their first principal components, each with variance one.

    An entry c counts as x = floor(grid * c) + shift (at most 2**40 steps from
    ``shift``).  One row per vector and component, numbered from 1 by falling
    variance: id_col, component, n (vectors in all), deviation (exact sum over
    the entries of (n * x - sum of x) ** 2, as a decimal), whitened, explained
    (the component's share of the whole variance) and identity_error (how far
    the covariance of ``whitened``, measured over all rows, is from the
    identity at most).

    Vectors that are null or hold null or non-finite entries are left out, as
    are those whose length is not the most frequent one (of equally frequent
    ones, the greatest).  Repeated rows count and return as often as they
    stand.  Components without variance are left out, so an empty table, a
    single vector or equal vectors give no rows.  Other columns are ignored.
    """
    kind = vectors.schema[id_col].dataType.simpleString()
    out = f"id {kind}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    rename = lambda df: df.withColumnRenamed("id", id_col)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    common = (rows.filter(usable("vector")).filter(F.size("vector") > 0).groupBy(F.size("vector").alias("length"))
              .agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("length")).first())
    if common is None:
        return rename(vectors.sparkSession.createDataFrame([], out))
    n, length = common["n"], common["length"]
    rows = rows.filter(usable("vector", length))
    only = rows.select("vector")
    sums = _summed(only, lambda x: x.sum(axis=0), "long", grid, shift).astype(np.int64)
    mean = sums / n

    def gram(x: np.ndarray) -> np.ndarray:
        centred = x - mean
        return centred.T @ centred

    covariance = _summed(only, gram, "double", grid, shift).reshape(length, length) / n
    values, basis = refined_eigenvectors((covariance + covariance.T) / 2)
    whole = float(np.trace(covariance))
    used = int(np.count_nonzero(values[:components] > max(whole, 0) * length * 1e-15))
    if not used:
        return rename(vectors.sparkSession.createDataFrame([], out))
    basis = basis[:, :used] / np.sqrt(values[:used])

    def moments(x: np.ndarray) -> np.ndarray:
        w = (x - mean) @ basis
        return np.vstack([w.sum(axis=0), w.T @ w])

    found = _summed(only, moments, "double", grid, shift).reshape(used + 1, used) / n
    error = float(np.abs(found[1:] - np.outer(found[0], found[0]) - np.eye(used)).max())
    explained = values[:used] / whole

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = on_grid(batch.column(1), grid, shift)
            at = np.repeat(np.arange(len(x)), used)
            deviation = pa.array(squared_length(n * x - sums), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at)), pa.array(np.tile(np.arange(1, used + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(at), n)), deviation.take(pa.array(at)), pa.array(((x - mean) @ basis).ravel()),
                 pa.array(np.tile(explained, len(x))), pa.array(np.full(len(at), error))],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rename(rows.mapInArrow(project, out))
