"""Whitening against the eigenvectors of the full covariance matrix."""

from __future__ import annotations

import numpy as np
import pytest

from trendmill.llm import whitening

ROWS = "vec_id long, x array<long>, component string"


def whitened(spark, vectors, **settings):
    rows = spark.createDataFrame([(k, v, "x") for k, v in enumerate(vectors)], ROWS)
    return whitening.whiten(rows, **settings).collect()


def check(got, vectors, components):
    every = np.unique(np.array(vectors), axis=0)
    n, mean = len(every), every.mean(axis=0)
    variances, directions = np.linalg.eigh((every - mean).T @ (every - mean) / n)
    out = {(r.vec_id, r.component): r for r in got}
    assert set(out) == {(k, c) for k in range(len(vectors)) for c in range(1, components + 1)}
    for c in range(1, components + 1):
        want = (np.array(vectors) - mean) @ directions[:, -c] / np.sqrt(variances[-c])
        mine = np.array([out[k, c].whitened for k in range(len(vectors))])
        assert min(np.abs(mine - want).max(), np.abs(mine + want).max()) < 1e-9
        assert out[0, c].explained == pytest.approx(variances[-c] / variances.sum(), rel=1e-10)
    sums = every.sum(axis=0)
    assert all(r.deviation == sum((n * int(x) - int(s)) ** 2 for x, s in zip(vectors[r.vec_id], sums)) and r.n == n for r in got)
    assert max(r.identity_error for r in got) < 1e-9


def test_components(spark):
    rng = np.random.default_rng(5)
    made = (rng.normal(size=(400, 24)) @ rng.normal(size=(24, 24)) * 9).astype(int) + 1_000_000
    vectors = made.tolist() + made[:3].tolist() * 30
    check(whitened(spark, vectors), vectors, 16)


def test_directions_without_variance_and_repeated_variances(spark):
    vectors = [[5 * a, 3 * b, 7, 5 * a] for a in (-1, 0, 1) for b in (-2, 0, 2)]
    check(whitened(spark, vectors), vectors, 2)
    corners = [[s if k == at else 0 for k in range(5)] for at in range(5) for s in (-9, 9)]  # all variances are equal
    got = whitened(spark, corners, components=5)
    assert {r.component for r in got} == set(range(1, 6)) and got[0].identity_error < 1e-9


def test_odd_vectors(spark):
    assert whitened(spark, []) == [] and whitened(spark, [None, [None, 1], []]) == [] and whitened(spark, [[1, 2]] * 3) == []
    got = whitened(spark, [[1, 2], [3, 5], None, [1], [1, 2], [None, 4]])
    assert {(r.vec_id, r.component) for r in got} == {(0, 1), (1, 1), (4, 1)}
    big = whitened(spark, [[0, 0], [2**40, 1], [5, 5]])
    assert [r.deviation for r in big if r.component == 1].count(None) > 0
