"""Whitening against numpy's own eigendecomposition.  All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from linkrank.llm import whitening
from linkrank.llm.whitening import orthogonal_columns, pivoted_cholesky, whitened_vectors

SCHEMA = "vec_id long, embedding array<float>, label int"


def table(spark, vectors):
    rows = [(i, v if v is None else [None if c is None else float(c) for c in v], 0) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def test_coordinates_match_an_eigendecomposition(spark, monkeypatch):
    monkeypatch.setattr(whitening, "FAN_IN", 2)
    rng = np.random.default_rng(4)
    raw = (rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6))).astype(np.float32)
    vectors = [*raw.tolist(), *raw[:100].tolist(), None, [None] * 6, [float("nan")] * 6, [float("inf"), 1, 1, 1, 1, 1]]
    found = whitened_vectors(table(spark, vectors).repartition(7), components=4).orderBy("vec_id", "component").toPandas()
    x = np.floor(64 * np.array(vectors[:400], dtype=np.float32).astype(float)).astype(int) + 1_000_000
    fitted = np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    centred = fitted - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:4], axes[:, ::-1][:, :4]
    expected = (x - sums / n) @ axes / np.sqrt(values)
    own = found["whitened"].to_numpy().reshape(400, 4)
    signs = np.sign((own * expected).sum(0))
    assert np.allclose(own * signs, expected, atol=1e-9)
    assert set(found["n"]) == {n}
    assert found["deviation"][::4].tolist() == ((n * x - sums) ** 2).sum(1).tolist()
    assert np.allclose(found["explained"][:4], values / np.trace(centred.T @ centred / n))
    assert found["identity_error"].nunique() == 1 and found["identity_error"][0] < 1e-10


def test_factors_keep_small_eigenvalues():
    rng = np.random.default_rng(1)
    axes = np.linalg.qr(rng.normal(size=(9, 9)))[0]
    values = np.array([1e6, 1e3, 1e3, 1.0, 1.0, 1.0, 1e-3, 0.0, 0.0])
    a = (axes * values) @ axes.T
    factor = pivoted_cholesky(a)
    assert np.allclose(factor @ factor.T, a, atol=1e-8)
    rotated = orthogonal_columns(factor)
    assert np.allclose(sorted(np.square(rotated).sum(0), reverse=True)[:7], values[:7], rtol=1e-6)


def test_directions_without_variance_have_no_component(spark):
    flat = [[a, 2 * a, 5.0] for a in range(5)]
    assert {r.component for r in whitened_vectors(table(spark, flat)).collect()} == {1}
    assert whitened_vectors(table(spark, [[1, 2, 3]] * 4)).collect() == []
    assert whitened_vectors(table(spark, flat).limit(0)).collect() == []
    assert whitened_vectors(table(spark, [[], None])).collect() == []


def test_odd_rows(spark):
    rows = [(1, [0.0, 1.0]), (1, [0.0, 1.0]), (None, [3.0, 1.5]), (2, [7.0, -2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "5 AS n", "6 AS x", "7 AS part")
    found = whitened_vectors(vectors)
    assert sorted(str(r.vec_id) for r in found.collect()) == ["1"] * 4 + ["2"] * 2 + ["None"] * 2
    assert {r.n for r in found.collect()} == {3}
    with pytest.raises(ValueError, match="different numbers"):
        whitened_vectors(table(spark, [[1, 2], [1, 2, 3]]))
