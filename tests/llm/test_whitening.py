"""Whitened embeddings against a plain computation in double precision."""

from __future__ import annotations

import numpy as np
import pytest

from pondreport.llm.whitening import principal_axes, whiten


def plain(vectors, count=4):
    grid = np.floor(np.array(vectors, np.float64) * 256)
    known = np.unique(grid, axis=0)
    centred = known - known.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(known))
    values, axes = values[::-1], axes[:, ::-1]
    return (grid - known.mean(axis=0)) @ axes[:, :count] / np.sqrt(values[:count]), values[:count] / values.sum(), len(known), grid, known


def rows_of(spark, vectors, **settings):
    rows = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>, component int")
    return whiten(rows.repartition(3), **settings).collect()


def test_same_as_plain_computation(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0.1] + 7).astype(np.float32).tolist()
    vectors += [vectors[0]] * 150  # one vector holds a third of the rows
    bad = [None, [], [1.0, None, 1.0, 1.0, 1.0, 1.0], [float("nan")] * 6, [float("inf")] * 6, [1.0] * 5]
    whitened, shares, n, grid, known = plain(vectors)
    rows = rows_of(spark, vectors + bad)
    assert len(rows) == 4 * len(vectors)
    signs = {}
    for r in rows:
        expected = whitened[r.vec_id, r.component - 1]
        sign = signs.setdefault(r.component, np.sign(expected * r.whitened))
        assert r.whitened == pytest.approx(sign * expected, abs=1e-9)
        assert r.explained == pytest.approx(shares[r.component - 1], rel=1e-9)
        assert r.n == n and r.identity_error < 1e-9
        assert r.deviation == int(((n * grid[r.vec_id] - known.sum(axis=0)) ** 2).sum())


def test_few_vectors(spark):
    assert rows_of(spark, [None, [None]]) == []
    one = rows_of(spark, [[0.5, 0.25]] * 3)
    assert [(r.n, r.deviation, r.whitened, r.explained) for r in one] == [(1, 0, None, None)] * 6
    line = rows_of(spark, [[0.0, 0.0], [1.0, 1.0]])
    assert {(r.component, r.whitened is None) for r in line} == {(1, False), (2, True)}
    assert {round(abs(r.whitened), 12) for r in line if r.component == 1} == {1.0}


def test_deviation_without_room_is_null(spark):
    rows = rows_of(spark, [[1e9, 0.0], [0.0, 0.0], [0.0, 1.0]])
    assert {r.deviation is None for r in rows if r.vec_id == 0} == {True}


@pytest.mark.parametrize("values", [[9, 4, 1], [5, 5, 5, 1], [3 + 1e-9, 3, 3 - 1e-12, 2, 1, 1e-9], [1, 1 + 1e-13, 1 + 2e-13, 0, 0]])
def test_clustered_eigenvalues_are_told_apart(values):
    rng = np.random.default_rng(2)
    true = np.linalg.qr(rng.normal(size=(len(values), len(values))))[0].astype(np.longdouble)
    for _ in range(3):  # orthogonal to extended precision
        true = true @ (3 * np.eye(len(values)) - true.T @ true) / 2
    matrix = (true * np.array(values, np.longdouble)) @ true.T
    found, axes = principal_axes((matrix + matrix.T) / 2)
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-16
    assert np.abs(matrix @ axes - axes * found).max() < 1e-16
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-16
