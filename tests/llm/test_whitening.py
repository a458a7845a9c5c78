"""Whitening against a dense eigenvalue decomposition, on made-up vectors."""

import numpy as np
import pytest

from tallyframe.llm import whitening


@pytest.mark.parametrize("subspace", [24, 96])
def test_eigenvectors_of_a_known_matrix(subspace):
    draw = np.random.default_rng(1)
    turn = np.linalg.qr(draw.normal(size=(80, 80)))[0]
    values = np.concatenate([[900, 500, 101, 100.5, 100], np.linspace(99, 0, 75)])
    matrix = (turn * values) @ turn.T
    found, vectors = whitening.leading_eigenvectors(lambda x: matrix @ x, 80, 4, subspace)
    assert np.allclose(found, values[:4], rtol=1e-13)
    assert np.allclose(np.abs((vectors * turn[:, :4]).sum(0)), 1, atol=1e-12)
    assert whitening.lengths(matrix @ vectors - vectors * found).max() < 1e-11


def test_whitened_vectors_equal_a_dense_decomposition(spark):
    draw = np.random.default_rng(2)
    x = draw.normal(size=(300, 12)) * np.linspace(3, 0.5, 12) + 1
    rows = [(i, v) for i, v in enumerate(x.tolist())]
    rows += [(7, rows[7][1]), (None, rows[8][1]), (900, rows[9][1])]  # repeats count once in the covariance
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1.0], []]
    vectors = spark.createDataFrame([(*r, "x") for r in rows + [(1000 + i, v) for i, v in enumerate(odd)]], "vec_id long, embedding array<double>, component string")
    found = whitening.whitened_components(vectors).collect()
    assert len(found) == 4 * 303 and {r["n"] for r in found} == {300}
    steps = np.floor(256 * x)
    centred = steps - steps.mean(0)
    values, turn = np.linalg.eigh(centred.T @ centred / 300)
    for c in range(4):
        own = {r["vec_id"]: r for r in found if r["component"] == c + 1}
        expected = centred @ turn[:, -1 - c] / np.sqrt(values[-1 - c])
        got = np.array([own[i]["whitened"] for i in range(300)])
        assert np.allclose(got * np.sign(got @ expected), expected, atol=1e-10)
        assert np.isclose(own[0]["explained"], values[-1 - c] / values.sum(), rtol=1e-12)
        assert own[900]["whitened"] == own[9]["whitened"] and own[0]["identity_error"] < 1e-12
    whole, total = steps.astype(int), steps.astype(int).sum(0)
    assert [own[i]["deviation"] for i in range(300)] == ((300 * whole - total) ** 2).sum(1).tolist()


def test_little_variance(spark):
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 5.0]) for i in range(9)], "vec_id long, embedding array<float>")
    rows = whitening.whitened_components(line).collect()
    assert {r["component"] for r in rows} == {1} and len(rows) == 9 and abs(rows[0]["explained"] - 1) < 1e-12
    assert whitening.whitened_components(line.where("vec_id = 3")).count() == 0
    assert whitening.whitened_components(line.limit(0)).count() == 0


def test_large_deviations_are_exact():
    x, sums = np.array([[3, -4], [2**20, 1]]), np.array([2**40, 7])
    n = 2**30
    exact = [sum((n * int(v) - int(s)) ** 2 for v, s in zip(row, sums, strict=True)) for row in x]
    assert whitening.squared_deviations(x, n, sums) == [v if v < 2**63 else None for v in exact]
    assert whitening.squared_deviations(x[:1], 5, np.array([1, 2])) == [14**2 + 22**2]
