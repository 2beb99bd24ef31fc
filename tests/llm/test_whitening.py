"""Eigenvectors and whitened components against NumPy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelrank.llm.symmetric_eigen import count_below, leading_eigenpairs, tridiagonal
from reelrank.llm.whitening import complete_vectors, covariance, fit_whitening, whiten


def _matrices():
    rng = np.random.default_rng(0)
    for n in (1, 2, 3, 7, 64, 150):
        a = rng.normal(size=(n, n))
        q = np.linalg.qr(a)[0]
        yield from (a @ a.T, np.eye(n), np.diag(np.arange(n) // 3 + 1.0), np.zeros((n, n)), np.outer(a[0], a[0]),
                    q @ np.diag([5.0] * (n // 2) + [1.0] * (n - n // 2)) @ q.T, q @ np.diag(1 + 1e-9 * np.arange(n)) @ q.T)


def test_leading_eigenpairs():
    for matrix in _matrices():
        matrix = (matrix + matrix.T) / 2
        values, vectors = leading_eigenpairs(matrix, 8)
        scale = max(1.0, np.abs(matrix).max() * len(matrix))
        assert values == pytest.approx(np.linalg.eigvalsh(matrix)[::-1][:8], abs=1e-13 * scale)
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * scale
        assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


def test_sturm_counts():
    matrix = np.random.default_rng(3).normal(size=(20, 20))
    matrix += matrix.T
    diagonal, beside, q = tridiagonal(matrix)
    assert np.abs(q @ (np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)) @ q.T - matrix).max() < 1e-12
    bounds = np.linspace(-15, 15, 50)
    assert count_below(diagonal, beside, bounds).tolist() == [(np.linalg.eigvalsh(matrix) < b).sum() for b in bounds]


def test_whitened_components(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(500, 12)) @ rng.normal(size=(12, 12)) + 1e6
    odd = [(900, None), (901, []), (902, [None] * 12), (903, [float("nan")] * 12), (904, [float("inf")] * 12), (905, [1.0] * 5)]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)] + odd + [(None, x[0].tolist())], "vec_id long, v array<double>")
    vectors = complete_vectors(table, "v").withColumn("n", F.lit("mine")).repartition(5)
    x = np.vstack([x, x[:1]])
    fitted = fit_whitening(vectors, "v", 4)
    assert fitted.n == 501
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / 501)
    assert fitted.variances == pytest.approx(values[::-1][:4], rel=1e-9)
    found = {r["vec_id"]: r["v"] for r in whiten(vectors, "v", fitted).collect()}
    expected = np.abs(centred @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4]))
    assert np.abs(np.abs([found[i] for i in range(500)]) - expected[:500]).max() < 1e-6
    assert np.abs(covariance(whiten(vectors, "v", fitted), "v")[2] - np.eye(4)).max() < 1e-9


def test_vectors_without_variance(spark):
    table = spark.createDataFrame([(i, [2.0, 3.0]) for i in range(5)], "vec_id long, v array<double>")
    for vectors in (table, table.where("false")):
        complete = complete_vectors(vectors, "v")
        fitted = fit_whitening(complete, "v", 8)
        assert len(fitted.variances) == 0
        assert [r["v"] for r in whiten(complete, "v", fitted).collect()] == [[]] * vectors.count()
    line = spark.createDataFrame([(i, [float(i), 7.0]) for i in range(5)], "vec_id long, v array<double>")
    assert len(fit_whitening(line, "v", 8).variances) == 1
