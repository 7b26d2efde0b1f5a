"""Whitening against numpy on small vectors, and on odd rows."""

import numpy as np
import pytest

from spotflow.llm.whitening import whiten

SCHEMA = "id long, index string, v array<double>, x int"


def expected(vectors, components, resolution=64):
    """Per vector: squared distances and absolute projections, computed in one piece."""
    x = np.floor(np.array(vectors, float) * resolution).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, basis = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, basis = values[::-1][:components], basis[:, ::-1][:, :components]
    shares = values / np.trace(np.atleast_2d(np.cov(fit.T, bias=True)))
    deviation = ((n * x - sums) ** 2).sum(axis=1)
    return n, deviation, np.abs((x - sums / n) @ basis / np.sqrt(values)), shares


def test_equals_numpy_with_repeated_odd_and_missing_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(3000, 6)) * [3, 2, 1.5, 1, 0.7, 0.2]).tolist()
    vectors += [vectors[0]] * 1500  # one vector repeated often
    bad = [None, [1.0, None] * 3, [float("nan")] * 6, [float("inf")] * 6]
    rows = [(i, "a", v, 7) for i, v in enumerate(vectors)] + [(-1 - i, None, v, None) for i, v in enumerate(bad)]
    found = whiten(spark.createDataFrame(rows, SCHEMA).repartition(5), "id", "v", components=4).toPandas()
    n, deviation, projections, shares = expected(vectors, 4)
    found = found.sort_values(["id", "component"])
    assert found.id.tolist() == np.repeat(np.arange(len(vectors)), 4).tolist()
    assert set(found.n) == {n}
    assert list(map(int, found.deviation[::4])) == deviation.tolist()
    assert np.allclose(found.whitened.abs().to_numpy().reshape(-1, 4), projections, atol=1e-9)
    assert np.allclose(found.explained[:4], shares)
    assert found.identity_error.max() < 1e-9
    same = found[found.id.isin([0, 3000, 4499])].whitened.to_numpy().reshape(3, 4)
    assert (same == same[0]).all()  # equal vectors have equal projections, signs included


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_no_rows_without_variance(spark, vectors):
    rows = spark.createDataFrame([(i, "", v, 0) for i, v in enumerate(vectors)], SCHEMA)
    assert whiten(rows, "id", "v").count() == 0


def test_fewer_components_than_asked_for_and_short_vectors(spark):
    rows = [(1, "", [1.0, 0.0, 5.0], 0), (None, "", [2.0], 0), (1, "", [3.0, 0.0, 5.0], 0)]
    found = whiten(spark.createDataFrame(rows, SCHEMA), "id", "v").toPandas()
    assert sorted(found.component) == [1, 1, 1, 2, 2, 2]
    assert found.id.isna().sum() == 2
