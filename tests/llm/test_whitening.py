"""Whitening against a plain computation, and eigenvectors against known ones."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from marketlens.llm import whitening


@pytest.mark.parametrize("values", [np.arange(12, 0, -1.0), [5.0] * 4 + [5 - 1e-9] * 3 + [1.0, 1 - 1e-5, 1 - 2e-5, 0.0, 0.0], [3.0] * 12, [0.0] * 12])
def test_eigenvectors_are_correct_to_double_precision(values):
    values = np.array(values, dtype=np.longdouble)
    axes = np.linalg.qr(np.random.default_rng(5).normal(size=(12, 12)))[0].astype(np.longdouble)
    for _ in range(3):  # orthogonal to extended precision
        axes = axes @ (3 * np.eye(12) - axes.T @ axes) / 2
    matrix = (axes * values) @ axes.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.refined_eigenvectors(matrix)
    assert np.abs(found - values).max() < 1e-17 * 12
    assert np.abs(vectors.T @ vectors - np.eye(12)).max() < 1e-17
    assert np.abs(matrix @ vectors - vectors * found).max() < 1e-16
    for value in np.unique(values):
        same = values == value
        assert np.abs(vectors[:, same] @ vectors[:, same].T - axes[:, same] @ axes[:, same].T).max() < 1e-8


def test_equals_exact_sums(spark):
    rng = np.random.default_rng(7)
    x = rng.integers(-60, 60, (150, 5)) @ rng.integers(0, 3, (5, 5)) + 10**9
    rows = [(i % 140, v.tolist(), "x") for i, v in enumerate(np.concatenate([x, x[:30]]))]
    df = spark.createDataFrame(rows, "vec_id long, value array<long>, whitened_by string").repartition(7)
    model = whitening.fit(df, 3)
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    covariance = np.array([[float(sum(Fraction(int(n * a[i] - sums[i]) * int(n * a[j] - sums[j]), n**3) for a in fitted)) for j in range(5)] for i in range(5)])
    values, axes = np.linalg.eigh(covariance)
    assert model.n == n and np.allclose(model.variances, values[::-1][:3], rtol=1e-12) and np.isclose(model.total_variance, np.trace(covariance))
    assert whitening.identity_error(df, model) < 1e-9
    got = whitening.whiten(df, model).collect()
    assert len(got) == len(rows)
    for r in got:
        away = [n * a - int(s) for a, s in zip(r.value, sums)]
        assert int(r.deviation) == sum(a * a for a in away)
        plain = (np.array(away) / n) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
        assert np.allclose(np.abs(r.whitened), np.abs(plain), atol=1e-9)


def test_tables_without_variance(spark):
    kind = "vec_id long, value array<long>"
    one = spark.createDataFrame([(1, [2, 3]), (2, [2, 3])], kind)
    for df, rows in ((one, 2), (one.limit(0), 0), (spark.createDataFrame([(1, [])], kind), 1)):
        model = whitening.fit(df, 2)
        assert len(model.variances) == 0 and whitening.identity_error(df, model) == 0
        assert [r.whitened for r in whitening.whiten(df, model).collect()] == [[]] * rows
    with pytest.raises(ValueError, match="between 1 and 2"):
        whitening.fit(spark.createDataFrame([(1, [2]), (2, [2, 3])], kind), 2)


def test_large_deviations_stay_exact(spark):
    df = spark.createDataFrame([(1, [0, 0]), (2, [2**40, 1])], "vec_id long, value array<long>")
    got = whitening.whiten(df, whitening.fit(df, 2)).collect()
    assert {int(r.deviation) for r in got} == {2**80 + 1} and all(len(r.whitened) == 1 for r in got)
