"""Whitening against a direct eigendecomposition, on made-up vectors."""

import math

import numpy as np

from tidewatch.llm.whitening import Spectrum, rank_one_update, whiten

ROWS = "vec_id long, embedding array<float>, component string"


def test_rank_one_updates_with_repeated_and_rare_directions():
    draw = np.random.default_rng(1)
    values, vectors, direct = np.zeros(12), np.eye(12), np.zeros((12, 12))
    for i in range(200):
        row = draw.standard_normal(12) * 10.0 ** draw.integers(-3, 3) * (draw.random(12) < 0.5)
        row = np.zeros(12) if i % 9 == 0 else row
        direct += np.outer(row, row)
        values, vectors = rank_one_update(values, vectors, row)
    assert np.abs(vectors * values @ vectors.T - direct).max() < 1e-11 * np.abs(direct).max()
    assert np.abs(vectors.T @ vectors - np.eye(12)).max() < 1e-11


def test_spectra_of_batches():
    x = np.random.default_rng(2).integers(-99, 99, (500, 8))
    found = Spectrum.empty(8)
    for part in np.split(x, [1, 4, 300]):
        found.add_vectors(part)
    around = x - x.mean(axis=0)
    assert np.allclose(found.vectors * found.values @ found.vectors.T, around.T @ around)


def test_whitening_equals_a_direct_one(spark):
    draw = np.random.default_rng(3)
    vectors = [v.tolist() for v in draw.standard_normal((300, 6)) * [5, 4, 3, 2, 1, 0.5] + 1]
    odd = [vectors[0], vectors[0], [0.0] * 6, None, [1.0, None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 6, [math.inf] * 6, [7.0, -7.0]]
    rows = spark.createDataFrame([(i, v, "") for i, v in enumerate(vectors + odd)], ROWS).repartition(7)
    x = {i: tuple(math.floor(256 * np.float32(c)) for c in v) + (0,) * (6 - len(v)) for i, v in enumerate(vectors + odd) if i not in range(303, 307)}
    fit = np.array(sorted(set(x.values())))
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    found = {(r.vec_id, r.component): r for r in whiten(rows).collect()}
    assert {i for i, _ in found} == set(x) and len(found) == 4 * len(x)
    for k in range(1, 5):
        direct = np.array([(np.array(v) - sums / n) @ directions[:, -k] / math.sqrt(values[-k]) for v in x.values()])
        ours = np.array([found[i, k].whitened for i in x])
        assert np.allclose(ours * np.sign(ours @ direct), direct)
        assert math.isclose(found[0, k].explained, values[-k] / values.sum())
    assert all(found[i, 1].deviation == sum((n * a - b) ** 2 for a, b in zip(v, sums.tolist())) for i, v in x.items())
    assert found[0, 1].n == n and found[0, 1].identity_error < 1e-9


def test_without_variance_there_are_no_components(spark):
    for vectors in ([], [None], [[]], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        assert whiten(spark.createDataFrame([(i, v, "") for i, v in enumerate(vectors)], ROWS)).collect() == []
    line = whiten(spark.createDataFrame([(i, [float(i), 2.0 * i], "") for i in range(5)], ROWS)).collect()
    assert {r.component for r in line} == {1} and len(line) == 5
