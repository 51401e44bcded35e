"""Whitening against a dense eigenvalue decomposition."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratingkit.llm import queries, whitening


def _spectrum(kind, width, rng):
    return {"flat": np.ones(width), "near": 1 + rng.random(width) * 1e-3, "steep": 3.0 ** -np.arange(width), "low rank": np.arange(width) < 5}[kind]


@pytest.mark.parametrize("width", [1, 6, 90])
@pytest.mark.parametrize("kind", ["flat", "near", "steep", "low rank"])
def test_eigenpairs_equal_a_dense_decomposition(kind, width):
    rng = np.random.default_rng(width)
    turn = np.linalg.qr(rng.standard_normal((width, width)))[0]
    matrix = turn @ np.diag(_spectrum(kind, width, rng).astype(float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, axes = whitening.leading_eigenpairs(lambda block: matrix @ block, width, 16)
    want = np.linalg.eigvalsh(matrix)[::-1][:16]
    assert np.allclose(values, want, rtol=0, atol=1e-12 * want[0])
    assert np.linalg.norm(matrix @ axes - axes * values, axis=0).max() <= 2e-13 * want[0]
    assert np.allclose(axes.T @ axes, np.eye(len(values)), atol=1e-12)


def _plain(x, count):
    """Whitened rows up to sign, and the shares of the variance, from the different rows of ``x``."""
    fit = np.unique(x, axis=0)
    far = fit - fit.mean(axis=0)
    values, axes = np.linalg.eigh(far.T @ far / len(fit))
    values, axes = values[::-1][:count], axes[:, ::-1][:, :count]
    return len(fit), (x - fit.mean(axis=0)) @ axes / np.sqrt(values), values / far.var(axis=0).sum()


def test_whitened_vectors_equal_a_dense_decomposition(spark, tmp_path):
    rng = np.random.default_rng(3)
    vectors = (rng.standard_normal((400, 20)) * np.linspace(3, 1, 20)).astype(np.float32).tolist()
    vectors += [vectors[0]] * 150  # many copies of one vector
    odd = [None, [None] * 20, [float("nan")] * 20, [float("inf")] + [0.0] * 19, [1.0], []]
    rows = [(i, v, "x") for i, v in enumerate(vectors + odd)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string").repartition(7).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = queries.whitened_vectors(spark, str(tmp_path)).orderBy("vec_id", "component").toPandas()

    x = np.floor(64 * np.array(vectors, float)).astype(int) + 1_000_000
    n, white, share = _plain(x, 16)
    assert len(found) == len(vectors) * 16 and set(found.n) == {n}
    got = found.whitened.to_numpy().reshape(-1, 16)
    assert np.allclose(got * np.sign((got * white).sum(axis=0)), white, atol=1e-9)
    assert np.allclose(found.explained.to_numpy().reshape(-1, 16), share, rtol=1e-9)
    assert found.identity_error.max() < 1e-10 and found.identity_error.nunique() == 1
    sums = np.unique(x, axis=0).sum(axis=0)
    assert found.deviation.tolist() == [int(v) for v in ((n * x - sums) ** 2).sum(axis=1) for _ in range(16)]


def test_deviations_stay_exact_beyond_small_numbers():
    x = np.array([[2**40, 5], [0, 0], [2**20, 1]])
    n, sums = 3, [int(s) for s in x.sum(axis=0)]
    want = [sum((n * int(v) - s) ** 2 for v, s in zip(row, sums)) for row in x]
    assert whitening.Centre(n, sums).squared(x) == [v if v < 2**63 else None for v in want]


def test_vectors_without_variance_have_no_components(spark):
    for rows in ([], [(1, None)], [(1, [3, 4]), (2, [3, 4])]):
        df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
        assert whitening.whitened(df).count() == 0
    df = spark.createDataFrame([(1, [3, 4]), (2, [5, 4]), (None, [7, 4])], "vec_id long, vector array<long>")
    assert whitening.whitened(df).select(F.max("component")).first()[0] == 1
