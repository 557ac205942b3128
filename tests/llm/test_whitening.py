"""Whitening against NumPy's eigenvalue routine, on vectors made up for these tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from mirrortrade.llm.whitening import fit_whitening, leading_components, polar_factor, whiten

SCHEMA = "vec_id long, embedding array<double>, whitened string, v string"


@pytest.mark.parametrize("values", [np.arange(1, 41.0), np.r_[np.full(5, 3.0), np.full(5, 1.0)], np.r_[1e6, 10.0, 1.0, 1e-3, 0, 0], np.ones(7), np.zeros(3)])
def test_components_match_eigenvalues(values):
    q, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values), len(values))))
    matrix = (q * values) @ q.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = leading_components(matrix, 4)
    scale = max(values.max(), 1e-300)
    assert np.allclose(found, np.sort(values)[::-1][:4], atol=1e-13 * scale, rtol=0)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * scale) and np.allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-13)


def test_polar_factor_is_the_sign():
    q, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((20, 20)))
    values = np.r_[-np.logspace(-12, 0, 10), np.logspace(-12, 0, 10)]
    assert np.allclose(polar_factor((q * values) @ q.T), (q * np.sign(values)) @ q.T, atol=1e-3)
    assert np.allclose(polar_factor((q * np.sign(values)) @ q.T), (q * np.sign(values)) @ q.T, atol=1e-13)


def test_rows_are_whitened_whatever_their_offset(spark):
    rng = np.random.default_rng(3)
    vectors = np.round(rng.standard_normal((400, 6)) @ rng.standard_normal((6, 6)) * 50) + 1e6
    rows = [(i, [float(x) for x in v], "x", "x") for i, v in enumerate(vectors)] + [(400 + i, [float(x) for x in vectors[0]], "x", "x") for i in range(300)]
    odd = [(900, None, "x", "x"), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], "x", "x"), (902, [float("nan")] * 6, "x", "x"), (903, [1.0], "x", "x"), (904, [], "x", "x"), (905, [float("inf")] * 6, "x", "x")]
    table = spark.createDataFrame(rows + odd, SCHEMA)
    model, error = fit_whitening(table, components=4)
    distinct = np.unique(vectors, axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    want = (vectors - distinct.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    got = {r.vec_id: r.whitened for r in whiten(table, model).collect()}
    found = np.array([got[i] for i in range(400)])
    assert model.count == len(distinct) and error < 1e-9
    assert np.allclose(found * np.sign((found * want).sum(axis=0)), want, atol=1e-8)
    assert all(got[i] is None for i in range(900, 906)) and got[650] == got[0]


def test_vectors_without_variance(spark):
    same = spark.createDataFrame([(i, [1.0, 2.0], "x", "x") for i in range(5)], SCHEMA)
    model, error = fit_whitening(same)
    assert error == 0 and whiten(same, model).select(F.sum(F.size("whitened"))).first()[0] == 0
    none = same.limit(0)
    assert whiten(same, fit_whitening(none)[0]).where("whitened IS NOT NULL").count() == 0
