"""Whitening against exact fractions and a plain eigensolver, and eigenvectors of clustered eigenvalues."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tripmart.llm.whitening import eigenvectors, whitened_vectors


def rows_with(vectors, extra=()):
    return [(i, [float(c) for c in v], 1) for i, v in enumerate(vectors)] + list(extra)


def test_whitened_vectors_follow_their_definition(spark):
    rng = np.random.default_rng(3)
    vectors = np.float32(rng.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0.1] + [0, 1e5, -3, 0, 0, 7])
    vectors[250:] = vectors[:50]
    odd = [(1, None, 1), (2, [], 1), (3, [1.0, None, 0.0, 0.0, 0.0, 0.0], 1), (4, [math.nan] * 6, 1), (5, [math.inf] + [0.0] * 5, 1)]
    odd += [(6, [1.0, 2.0], 1), (None, [float(c) for c in vectors[0]], 1), (0, [float(c) for c in vectors[0]], 1)]
    frame = spark.createDataFrame(rows_with(vectors, odd), "vec_id int, embedding array<float>, component int").repartition(5)
    got = {}
    for r in whitened_vectors(spark, frame).collect():
        got.setdefault(r["vec_id"], {}).setdefault(r["component"], []).append(r)
    assert set(got) == {*range(300), None} and all(set(g) == {1, 2, 3, 4} for g in got.values()) and len(got[0][1]) == 2

    x = np.floor(vectors.astype(float) * 256).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    for component in range(1, 5):
        e, axis = values[-component], axes[:, -component]
        want = (x - sums / n) @ axis / math.sqrt(e)
        rows = [got[i][component][0] for i in range(300)]
        whitened = np.array([r["whitened"] for r in rows])
        assert min(np.abs(whitened - want).max(), np.abs(whitened + want).max()) < 1e-9
        assert [r["deviation"] for r in rows] == [int(((n * v - sums) ** 2).sum()) for v in x]
        assert {r["n"] for r in rows} == {n} and rows[0]["explained"] == pytest.approx(e / values.sum())
        assert {r["identity_error"] for r in rows}.pop() < 1e-9


def test_tables_without_variance_or_rows(spark):
    one = spark.createDataFrame([(1, [0.5, 2.0]), (2, [0.5, 2.0])], "vec_id long, embedding array<double>")
    found = [tuple(r) for r in whitened_vectors(spark, one).orderBy("vec_id", "component").collect()]
    assert found == [(i, c, 1, 0, None, 0.0, 0.0) for i in (1, 2) for c in (1, 2)]
    assert whitened_vectors(spark, one.limit(0)).collect() == []
    far = spark.createDataFrame([(1, [1e15]), (2, [-1e15])], "vec_id long, embedding array<double>")
    assert {(r["deviation"], abs(r["whitened"])) for r in whitened_vectors(spark, far).collect()} == {(None, 1.0)}


@pytest.mark.parametrize("gap", [1e-3, 1e-7, 1e-10, 0.0])
def test_close_eigenvalues_are_told_apart(gap):
    rng = np.random.default_rng(1)
    values = np.r_[2.0, 1 + gap, 1.0, 1 - gap, np.linspace(0.5, 0.1, 28)]
    axes = np.linalg.qr(rng.normal(size=(32, 32)))[0].astype(np.longdouble)
    for _ in range(3):  # orthogonal to extended precision
        axes = axes @ (3 * np.eye(32, dtype=np.longdouble) - axes.T @ axes) / 2
    matrix = (axes * values) @ axes.T
    found, vectors = eigenvectors(matrix)
    assert np.abs(found - values).max() < 1e-15
    assert np.abs(vectors.T @ vectors - np.eye(32)).max() < 1e-14
    alike = np.abs(axes.T @ vectors)
    apart = np.r_[0, 4:32] if gap == 0 else np.arange(32)
    assert np.abs(alike[np.ix_(apart, apart)] - np.eye(len(apart))).max() < 1e-14 + 1e-18 / (gap or 1)
