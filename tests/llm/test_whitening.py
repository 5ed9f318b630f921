"""Whitening against a direct eigendecomposition.  All vectors are made up for the tests."""

import numpy as np
import pytest

from kerbside.llm import whitening


@pytest.mark.parametrize("size, kinds", [(12, 400), (12, 5), (1, 30)])
def test_spectra_add_up(size, kinds):
    rng = np.random.default_rng(size + kinds)
    x = rng.integers(-9, 9, (kinds, size))[rng.integers(0, kinds, 500)].astype(float)  # with repeats and, of 5 kinds, low rank
    with np.errstate(all="ignore"):
        found = whitening.add_spectra(whitening.add_vectors(x[:333]), whitening.add_vectors(x[333:]))
    apart = x - x.mean(0)
    assert found.count == 500 and np.allclose(found.mean, x.mean(0))
    assert np.allclose(found.axes.T @ found.axes, np.eye(size), atol=1e-12)
    assert np.allclose(found.axes * found.values @ found.axes.T, apart.T @ apart, atol=1e-8)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(8)
    data = rng.normal(size=(900, 10)) * np.arange(1, 11)
    data[300:600] = data[0]  # a third are copies
    data[:, 4] = 2.5  # no spread
    odd = [None, [], [1.0], [float("nan")] * 10, [float("inf")] * 10, [None] * 10, [1e300] * 10]
    rows = [(i, x.tolist(), "a") for i, x in enumerate(data)] + [(None, data[5].tolist(), "b")] + [(5000, x, "c") for x in odd]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, x string").repartition(5)

    whole = np.floor(64 * data).astype(np.int64) + 1_000_000
    distinct = np.unique(whole, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    expected = np.abs((whole - sums / n) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1]))

    model = whitening.learn_whitening(vectors, components=4)
    assert model.count == n and model.sums.tolist() == sums.tolist() and model.error < 1e-9
    assert np.allclose(model.explained, values[:-5:-1] / values.sum(), rtol=1e-9)
    found = whitening.whiten(vectors, model).collect()
    assert len(found) == 901
    for row in found:
        i = 5 if row.vec_id is None else row.vec_id
        assert np.allclose(np.abs(row.whitened), expected[i], atol=1e-9)
        assert row.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(whole[i], sums))
    assert len(whitening.learn_whitening(vectors).explained) == 9  # the direction without spread is left out


def test_too_little_to_whiten(spark):
    nothing = spark.createDataFrame([(1, None)], "vec_id long, embedding array<double>")
    assert whitening.learn_whitening(nothing) is None
    assert whitening.whiten(nothing, None).count() == 0
    alike = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], nothing.schema)
    assert [(r.whitened, r.deviation) for r in whitening.whiten(alike, whitening.learn_whitening(alike)).collect()] == [([], 0)] * 2
