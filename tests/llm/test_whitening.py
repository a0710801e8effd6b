"""Whitened vectors and exact eigenvalues against floating-point versions."""

import math

import numpy as np
import pytest

from rentlens.llm import exact_spectrum, whitening

SCHEMA = "vec_id long, embedding array<float>, id string, steps string, component string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "i", "s", "c") for i, v in enumerate(vectors)], SCHEMA).repartition(3)


def plain(vectors, components):
    steps = np.floor(64 * np.array(vectors, dtype=np.float32).astype(float))
    distinct = np.unique(steps, axis=0)
    values, turn = np.linalg.eigh(np.cov(distinct.T, bias=True))
    white = (steps - distinct.mean(0)) @ turn[:, ::-1] / np.sqrt(np.maximum(values[::-1], 1e-30))
    return len(distinct), steps, distinct, values[::-1] / values.sum(), white[:, :components]


def test_whitened_vectors_match_floating_point(spark):
    draw = np.random.default_rng(1)
    vectors = (draw.normal(size=(300, 6)) * [9, 5, 3, 2, 1, 0.5] @ np.linalg.qr(draw.normal(size=(6, 6)))[0]).tolist()
    vectors += vectors[:1] * 100  # one vector makes up a quarter of the table
    odd = [None, [1.0, None, 0.0], [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0], []]
    found = whitening.whiten(table(spark, vectors + odd), components=4).collect()
    n, steps, distinct, shares, white = plain(vectors, 4)
    assert len(found) == 4 * len(vectors)
    signs = np.zeros(4)
    for row in found:
        c = row.component - 1
        signs[c] = signs[c] or np.sign(row.whitened * white[row.vec_id, c])
        assert row.whitened == pytest.approx(signs[c] * white[row.vec_id, c], abs=1e-9)
        assert row.n == n and row.explained == pytest.approx(shares[c]) and row.identity_error < 1e-9
        assert row.deviation == int(((n * steps[row.vec_id] - distinct.sum(0)) ** 2).sum())


def test_directions_without_spread_are_left_out(spark):
    line = [[float(i), 2.0 * i, 5.0] for i in range(10)]
    assert {r.component for r in whitening.whiten(table(spark, line)).collect()} == {1}
    for vectors in ([], [None], [[1.0, 2.0]] * 5, [[]]):
        assert whitening.whiten(table(spark, vectors)).collect() == []


def test_huge_entries_stay_exact(spark):
    rows = whitening.whiten(table(spark, [[1e9, 0.0], [-1e9, 1e9], [3e9, 5.0]])).collect()
    assert len(rows) == 6 and {r.deviation for r in rows} == {None}
    assert all(r.identity_error < 1e-9 for r in rows)


def test_roots_with_multiplicities_and_their_vectors(spark):
    turn = np.array([[1, 1, 1, 1], [1, -1, 1, -1], [1, 1, -1, -1], [1, -1, -1, 1]], dtype=object)
    matrix = turn @ np.diag(np.array([7, 7, 3, 0], dtype=object)) @ turn.T  # eigenvalues 28, 28, 12 and 0
    assert exact_spectrum.characteristic_polynomial(spark, matrix) == [0, -9408, 1456, -68, 1]
    values, vectors = exact_spectrum.principal_components(spark, matrix, 4)
    assert [float(v) for v in values] == [28, 28, 12]
    assert np.allclose(vectors @ vectors.T, np.eye(3), atol=1e-14)
    assert np.allclose(matrix.astype(float) @ vectors.T, vectors.T * [28, 28, 12], atol=1e-12)
    assert [float(v) for v in exact_spectrum.principal_components(spark, matrix, 1)[0]] == [28]
