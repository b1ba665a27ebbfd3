"""Whitening against NumPy on exact integers; all vectors are made up."""

import numpy as np
import pytest

from tidewell.llm.whitening import cross_products, whiten

KIND = "vec_id long, embedding array<float>, n int, component string"


@pytest.mark.parametrize("most", [3, 2000, 1 << 40, 1 << 52])
def test_products_are_exact(most):
    x = np.random.default_rng(1).integers(-most, most, (133, 4))
    x[:, 2] = 7
    sums, products = cross_products(x)
    big = x.astype(object)
    assert (sums == big.sum(0)).all() and (products == big.T @ big).all()


def test_whitened_vectors(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(500, 12)) @ rng.normal(size=(12, 12)) / 7).astype(np.float32)
    odd = [None, [], [None] + [0.1] * 11, [float("nan")] * 12, [float("inf")] + [0.0] * 11, [0.5] * 3]
    rows = [(i, v.tolist(), 1, "c") for i, v in enumerate(vectors)] + [(900 + i, v, 1, "c") for i, v in enumerate(odd)]
    got = whiten(spark.createDataFrame(rows, KIND).repartition(5), 8).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(vectors.astype(float) * 1024).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(0)
    centred = x - sums / n
    covariance = centred.T @ centred / n
    values, axes = np.linalg.eigh(covariance)
    best = np.argsort(-values)[:8]
    want = centred @ axes[:, best] / np.sqrt(values[best])
    result = got.whitened.to_numpy().reshape(-1, 8)
    assert got.vec_id.tolist() == np.repeat(np.arange(n), 8).tolist() and set(got.n) == {n}
    assert np.allclose(result * np.sign((result * want).sum(0)), want, atol=1e-9)
    assert got.deviation.tolist() == np.repeat(((n * x - sums) ** 2).sum(1), 8).tolist()
    assert np.allclose(got.explained[:8], values[best] / np.trace(covariance))
    assert got.identity_error.nunique() == 1 and np.isclose(got.identity_error.iloc[0], np.abs(np.cov(result.T, bias=True) - np.eye(8)).max(), atol=1e-12)


def test_vectors_without_variance(spark):
    """Equal vectors lie in the middle, and no component has any variance."""
    got = whiten(spark.createDataFrame([(i, [0.5, 1e30], 1, "c") for i in (1, 1, 2)], KIND)).collect()
    assert sorted(tuple(r) for r in got) == sorted((i, c, 3, 0, None, None, None) for i in (1, 1, 2) for c in (1, 2))


def test_no_vectors(spark):
    assert whiten(spark.createDataFrame([(1, None, 1, "c")], KIND)).collect() == []
