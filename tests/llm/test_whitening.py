"""Whitening against a direct eigendecomposition, on small made-up vectors and hard spectra."""

from __future__ import annotations

import numpy as np
import pytest

from lendspark.llm import whitening

VECTORS = "vec_id bigint, embedding array<float>, label int, x string, n int"


@pytest.mark.parametrize("spectrum", [[9, 5, 3, 2, 1, 0.5], [4, 4, 4, 1, 1, 0], [1, 1 - 1e-13, 0.5, 1e-9, 0, 0], [0] * 6, [1e12, 1, 1e-3, 0, 0, 0], [2, 2 - 1e-6, 2 - 2e-6, 1, 1, 1]])
def test_components_of_known_spectra(spectrum):
    turn = np.linalg.qr(np.random.RandomState(3).normal(size=(6, 6)))[0]
    matrix = turn @ np.diag(spectrum) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = whitening.leading_components(matrix, 4)
    want = [x for x in sorted(spectrum, reverse=True)[:4] if x > max(spectrum) * 1e-13]
    assert values == pytest.approx(want, abs=max(spectrum) * 1e-13)
    assert vectors.T @ vectors == pytest.approx(np.eye(len(want)), abs=1e-12)
    assert matrix @ vectors == pytest.approx(vectors * values, abs=max(spectrum) * 1e-13)


def test_counts_of_eigenvalues():
    for seed in range(20):
        a = np.random.RandomState(seed).normal(size=(9, 9))
        a = a + a.T
        np.fill_diagonal(a, 0)
        for shift in (-2, 0, 1.5):
            assert whitening.eigenvalues_above(a, shift) == (np.linalg.eigvalsh(a) > shift).sum()


def test_whitened_vectors(spark):
    pick = np.random.RandomState(5)
    good = (pick.normal(size=(300, 6)) * [5, 4, 3, 2, 1, 0.5]).astype(np.float32).tolist()
    good += good[:40] * 3
    odd = [None, [], [1.0, None, 2.0, 3.0, 4.0, 5.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [1.0, 2.0]]
    rows = [(i, v, None, "a", 1) for i, v in enumerate(good + odd)]
    got = whitening.whiten(spark.createDataFrame(rows, VECTORS).repartition(5), 4).toPandas()
    x = np.floor(64 * np.array(good)).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, mean = len(fit), fit.mean(axis=0)
    covariance = np.cov(fit.T, bias=True)
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1][:4], vectors[:, ::-1][:, :4]
    assert len(got) == 4 * len(good) and set(got.n) == {n} and got.identity_error.max() < 1e-9
    wide = got.pivot(index="vec_id", columns="component", values="whitened")
    assert list(wide.index) == list(range(len(good))) and list(wide.columns) == [1, 2, 3, 4]
    want = (x - mean) @ vectors / np.sqrt(values)
    sign = np.sign((wide.to_numpy() * want).sum(axis=0))
    assert wide.to_numpy() * sign == pytest.approx(want, abs=1e-8)
    assert got[got.vec_id == 0].explained.to_numpy() == pytest.approx(values / np.trace(covariance))
    deviation = ((n * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    assert dict(zip(got.vec_id, got.deviation)) == dict(enumerate(deviation.tolist()))


def test_nothing_to_whiten(spark):
    assert whitening.whiten(spark.createDataFrame([], VECTORS)).count() == 0
    same = [(i, [1.0, 2.0], 0, "a", 1) for i in range(5)]
    assert whitening.whiten(spark.createDataFrame(same, VECTORS)).count() == 0
    # Two different vectors lie on one line.
    assert {r.component for r in whitening.whiten(spark.createDataFrame([*same, (9, [3e30, 2.0], 0, "a", 1)], VECTORS)).collect()} == {1}
