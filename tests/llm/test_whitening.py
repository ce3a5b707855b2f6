"""Whitened embeddings against NumPy's own eigenvectors and exact whole-number sums.

All vectors are made up for the tests.
"""

from __future__ import annotations

import numpy as np
import pytest

from skillscope.llm import whitening


@pytest.mark.parametrize("spectrum", [
    np.linspace(1, 10, 24), np.r_[np.full(10, 3.0), 3 + 1e-9 * np.arange(4), np.linspace(4, 9, 10)],
    np.r_[np.zeros(12), np.ones(12)], np.zeros(24)])
def test_refined_eigenvectors_solve_the_problem(spectrum):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(24, 24)))[0]
    matrix = (turn * spectrum) @ turn.T
    values, vectors = whitening.refined_eigenvectors((matrix + matrix.T) / 2)
    assert np.allclose(values, np.sort(spectrum)[::-1], atol=1e-13)
    assert np.allclose(vectors.T @ vectors, np.eye(24), atol=1e-14)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-13)


def test_whitened_rows_match_numpy(spark):
    rng = np.random.default_rng(2)
    own = (rng.normal(size=(300, 12)) * np.linspace(1, 3, 12)).astype(np.float32)
    own = np.concatenate([own, own[:5]])  # repeated rows count again
    rows = [(i, v.tolist(), "x", i) for i, v in enumerate(own)]
    rows += [(900, None, "x", 0), (901, [None] * 12, "x", 0), (902, [float("nan")] * 12, "x", 0),
             (903, [float("inf")] * 12, "x", 0), (904, [1.0], "x", 0), (905, [], "x", 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string, n long").repartition(4)
    found = whitening.whiten_vectors(table, components=5).collect()
    x = np.floor(own.astype(float) * 1024).astype(np.int64) + 100_000
    n, total = len(x), x.sum(axis=0)
    centred = x - total / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    deviation = [sum(int(d) ** 2 for d in n * row - total) for row in x]
    expected = centred @ vectors / np.sqrt(values)
    assert sorted((r["vec_id"], r["component"]) for r in found) == [(i, k) for i in range(n) for k in range(1, 6)]
    assert all(r["n"] == n and r["deviation"] == deviation[r["vec_id"]] for r in found)
    for k in range(5):
        got = np.array([r["whitened"] for r in sorted(found, key=lambda r: r["vec_id"]) if r["component"] == k + 1])
        assert np.allclose(got * np.sign(got @ expected[:, k]), expected[:, k], atol=1e-9)
        assert abs(next(r["explained"] for r in found if r["component"] == k + 1) - values[k] / values.sum()) < 1e-12
    assert {r["identity_error"] for r in found} == {found[0]["identity_error"]} and found[0]["identity_error"] < 1e-10


def test_tables_without_variance_give_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    for rows in (table, table.limit(1), table.limit(0)):
        assert whitening.whiten_vectors(rows).count() == 0


def test_deviations_beyond_64_bits_stay_exact():
    rows = np.array([[1 << 40, 3], [5, -7]])
    assert whitening.squared_length(rows) == [(1 << 80) + 9, 74]
