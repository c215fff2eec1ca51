"""Whitened vectors against exact fractions and numpy on made-up embeddings."""

from fractions import Fraction

import numpy as np
import pytest

from plyframe.llm import whitening


def exact_covariance(x):
    """Covariances of rows of whole numbers in exact arithmetic."""
    n = len(x)
    means = [Fraction(sum(c), n) for c in zip(*x)]
    rows = [[v - m for v, m in zip(r, means)] for r in x]
    return np.array([[float(sum(r[i] * r[j] for r in rows) / n) for j in range(len(means))] for i in range(len(means))])


def embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string, whitened string")


@pytest.fixture(scope="module")
def made_up():
    rng = np.random.default_rng(5)
    mixed = rng.normal(size=(300, 6)) @ np.diag([9, 4, 2, 1, .5, .3]) @ np.linalg.qr(rng.normal(size=(6, 6)))[0]
    return (mixed + [100, -50, 0, 3, 0, 0]).astype(np.float32)


def test_components_match_exact_fractions(spark, made_up):
    rows = [(i, [float(c) for c in v], "theirs", "theirs") for i, v in enumerate(made_up)]
    odd = [(900, None, None, None), (901, [], None, None), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0], None, None),
           (903, [float("nan")] + [0.0] * 5, None, None), (904, [float("-inf")] + [0.0] * 5, None, None), (905, [1.0], None, None)]
    vectors = whitening.usable(embeddings(spark, rows + odd).repartition(5))
    model = whitening.fit(vectors)
    x = [[int(np.floor(64.0 * float(c))) + 1_000_000 for c in v] for v in made_up]
    assert model.n == 300 and model.sums == [sum(c) for c in zip(*x)]
    covariance = exact_covariance(x)
    assert np.allclose(model.components @ np.diag(model.variances) @ model.components.T, covariance, rtol=0, atol=1e-8)
    assert (np.diff(model.variances) <= 0).all() and sum(model.explained) == pytest.approx(1)
    got = {r.vec_id: r.found for r in vectors.select(
        "vec_id", whitening.whitened(vectors.embedding, model, 4).alias("found")).collect()}
    assert sorted(got) == list(range(300))
    assert all(got[i].deviation == sum((300 * v - s) ** 2 for v, s in zip(r, model.sums)) for i, r in enumerate(x))
    table = np.array([got[i].whitened for i in range(300)])
    assert np.abs(table.T @ table / 300 - np.eye(4)).max() < 1e-9
    assert whitening.identity_error(vectors, model, 4) < 1e-9


def test_totals_are_exact_for_far_entries(spark):
    rows = [(1, [1e30, 0.0], None, None), (2, [-3e12, 1.0], None, None), (3, [5.0, 2.0], None, None)]
    vectors = embeddings(spark, rows)
    model = whitening.fit(vectors)
    x = [[min(int(64 * np.float64(np.float32(c))), 1 << 60) + 1_000_000 for c in r[1]] for r in rows]
    assert model.sums == [sum(c) for c in zip(*x)]
    assert model.total_variance == pytest.approx(np.trace(exact_covariance(x)))
    got = vectors.select(whitening.whitened(vectors.embedding, model).alias("found")).collect()
    assert all(r.found.deviation is None for r in got)


def test_without_variance_or_rows(spark):
    same = embeddings(spark, [(i, [1.0, float(i % 2)], None, None) for i in range(4)])
    model = whitening.fit(same)
    assert {tuple(r.found.whitened) for r in same.select(whitening.whitened(same.embedding, model).alias("found")).collect()} in (
        {(1.0, None), (-1.0, None)},)
    assert whitening.identity_error(same, model) < 1e-12
    none = whitening.usable(same.where("false"))
    model = whitening.fit(none)
    assert (model.n, model.explained, whitening.identity_error(none, model)) == (0, [], 0.0)
    assert none.select(whitening.whitened(none.embedding, model)).collect() == []
