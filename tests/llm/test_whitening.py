"""Whitened vectors against a plain eigendecomposition."""

import numpy as np
import pytest

from cargoledger.llm.whitening import leading_components, learn_whitening, polar_factor, whitened


def symmetric(values, seed=1):
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return turn * np.array(values, float) @ turn.T


def test_polar_factor_has_the_signs_of_the_eigenvalues():
    found = polar_factor(symmetric([5, 1e-9, -3e-7, -1]))
    assert np.allclose(found, symmetric([1, 1, -1, -1]), atol=1e-6)
    assert np.allclose(found @ found, np.eye(4), atol=1e-13)


@pytest.mark.parametrize("values", [
    list(range(1, 65)), [3.0] * 5, [7, 7, 7, 1, 1], [1e8, 1, 1e-3, 0, 0], [0.0, 0.0], [2.0], [3, 2, 1], list(np.geomspace(1, 1e-12, 30))])
def test_components_equal_plain_ones(values):
    matrix = symmetric(values)
    for count in (1, 3, len(values)):
        count = min(count, len(values))
        found, axes = leading_components(matrix, count)
        assert np.allclose(found, np.sort(np.linalg.eigvalsh(matrix))[::-1][:count], atol=1e-13 * (1 + max(values)))
        assert np.allclose(axes.T @ axes, np.eye(count), atol=1e-13)
        assert np.allclose(matrix @ axes, axes * found, atol=1e-12 * (1 + max(values)))


def test_equal_to_plain_whitening(spark):
    rng = np.random.default_rng(3)
    x = np.floor(rng.normal(size=(700, 12)) @ rng.normal(size=(12, 12)) * 100) + 1e8
    odd = [None, [], [1.0] * 11, [float("nan")] * 12, [float("inf")] + [1.0] * 11, [None] + [1.0] * 11]
    rows = [(k, [float(y) for y in v] if v is not None and None not in v else v, "kept", 1.5) for k, v in enumerate([*x, x[0], *odd])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, note string, whitened double").repartition(5)
    x = np.concatenate([x, x[:1]])
    fit = learn_whitening(table, 5)
    got = whitened(table, fit).collect()
    assert {(r.vec_id, r.component) for r in got} == {(k, c) for k in range(701) for c in range(1, 6)}
    assert {(r.n, r.note) for r in got} == {(701, "kept")}
    assert got[0].identity_error < 1e-9

    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    want = (centred @ axes / np.sqrt(values))[:, ::-1][:, :5]
    have = np.zeros((701, 5))
    for r in got:
        have[r.vec_id, r.component - 1] = r.whitened
        assert r.explained == pytest.approx(values[-r.component] / values.sum(), rel=1e-9)
    signs = np.sign((have * want).sum(0))
    assert np.allclose(have * signs, want, atol=1e-7)


def test_vectors_that_do_not_vary(spark):
    flat = spark.createDataFrame([(k, [2.0, 3.0]) for k in range(3)], "vec_id long, embedding array<double>")
    assert {(r.component, r.whitened, r.explained, r.identity_error) for r in whitened(flat, learn_whitening(flat)).collect()} == {(1, 0.0, 0.0, 0.0), (2, 0.0, 0.0, 0.0)}
    line = spark.createDataFrame([(k, [float(k), 3.0, -float(k)]) for k in range(4)], "vec_id long, embedding array<double>")
    rows = whitened(line, learn_whitening(line)).collect()
    assert sum(r.whitened**2 for r in rows if r.component == 1) == pytest.approx(4)
    assert {r.whitened for r in rows if r.component > 1} == {0.0}


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert learn_whitening(none) is None
    assert whitened(none, None).collect() == []
