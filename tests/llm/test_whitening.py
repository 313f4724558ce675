"""Whitening against a direct eigendecomposition, over vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from quayside.llm.whitening import whitened

SCHEMA = "vec_id long, embedding array<double>, x string"


def fitted(spark, rows):
    return whitened(spark.createDataFrame([(*row, "") for row in rows], SCHEMA)).collect()


def check(rows, got, size):
    """Compare with numpy's own eigenvectors of the covariance of the distinct integer vectors."""
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in rows}
    fit = np.unique(np.array(list(whole.values())), axis=0)
    n, sums = len(fit), fit.sum(0)
    covariance = np.cov(fit.T, bias=True).reshape(size, size)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    assert {r.n for r in got} == {n} and all(r.identity_error < 1e-9 for r in got)
    for k in range(max(r.component for r in got)):
        mine = {r.vec_id: r for r in got if r.component == k + 1}
        assert mine.keys() == whole.keys()
        want = np.array([(whole[i] - sums / n) @ vectors[:, k] / np.sqrt(values[k]) for i in whole])
        have = np.array([mine[i].whitened for i in whole])
        assert np.allclose(have, want, atol=1e-7) or np.allclose(have, -want, atol=1e-7)
        assert mine[next(iter(whole))].explained == pytest.approx(values[k] / values.sum(), rel=1e-9)
    for r in got:
        assert int(r.deviation) == sum((n * int(x) - int(s)) ** 2 for x, s in zip(whole[r.vec_id], sums))


def test_equals_eigenvectors_of_the_covariance(spark):
    random = np.random.default_rng(4)
    mix = random.standard_normal((8, 8)) * (0.1 + np.arange(8) ** 2)
    rows = [(i, (random.standard_normal(8) @ mix + 3).tolist()) for i in range(700)]
    rows += [(i, rows[0][1]) for i in range(700, 1000)]  # equal vectors count once
    odd = [(2000, None), (2001, [None] * 8), (2002, [float("nan")] * 8), (2003, [1.0]), (None, [1.0] * 8), (2004, [1e300] * 8), (2005, [])]
    got = fitted(spark, rows + odd)
    assert len(got) == 4 * len(rows)
    check(rows, got, 8)


def test_dependent_and_constant_columns(spark):
    random = np.random.default_rng(5)
    rows = [(i, [a, b, -b, 7.0, a + b]) for i, (a, b) in enumerate(random.integers(-50, 50, (300, 2)).astype(float).tolist())]
    got = fitted(spark, rows)
    assert {r.component for r in got} == {1, 2}
    check(rows, got, 5)


def test_without_variance_there_are_no_components(spark):
    assert fitted(spark, []) == [] and fitted(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]) == []


def test_large_deviations_are_exact(spark):
    rows = [(i, [float(i * 4000), float(-i * i)]) for i in range(1000)]
    got = fitted(spark, rows)
    assert max(r.deviation for r in got) > 2 ** 63
    check(rows, got, 2)
