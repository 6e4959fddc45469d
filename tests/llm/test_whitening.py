import math

import numpy as np
import pytest

from tessel.llm.whitening import eigenvectors, whiten


def test_refined_eigenvectors_with_clusters():
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    for values in (np.geomspace(1, 1e-6, 40), np.r_[5, 5, 5, 2 + 1e-9, 2, np.linspace(1, 0.5, 35)], np.r_[np.ones(20), np.zeros(20)]):
        matrix = basis * values @ basis.T
        matrix = (matrix + matrix.T) / 2
        found, vectors = eigenvectors(matrix)
        assert np.abs(found - np.sort(values)[::-1]).max() < 1e-14 * 10
        assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-14
        assert np.abs(matrix @ vectors - vectors * found).max() < 1e-14


def test_whitened_rows_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    points = (rng.normal(size=(300, 6)) * [5, 3, 3, 1, 0.5, 0.2]).tolist()
    odd = [None, [], [1.0, None], [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0, 2.0], [3.0, 2.0]]
    rows = [(i, p, "clash") for i, p in enumerate(points + points[:50] + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, component string")
    got = whiten(table, most=4).collect()
    x = [[math.floor(64 * c) + 1_000_000 for c in p] for p in points]
    fit = np.array(sorted(set(map(tuple, x))))
    n, sums = len(fit), fit.sum(0)
    centred = fit - fit.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    wide = {(r.vec_id, r.component): r for r in got if r.vec_id < 350}
    assert len(wide) == 350 * 4
    for k in range(4):
        expected = (np.array(x) - fit.mean(0)) @ vectors[:, k] / math.sqrt(values[k])
        found = np.array([wide[i, k + 1].whitened for i in range(300)])
        assert min(np.abs(found - expected).max(), np.abs(found + expected).max()) < 1e-9
        assert wide[7, k + 1].explained == pytest.approx(values[k] / values.sum())
    for i in (0, 9, 349):
        assert wide[i, 1].deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i % 300], sums)) and wide[i, 1].n == n
    assert max(r.identity_error for r in got) < 1e-9
    # The two short vectors have one component of their own.
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9)) for r in got if r.vec_id >= 350) == [(355, 1, 1.0), (356, 1, 1.0)]


def test_equal_vectors_and_empty_tables_give_no_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    assert whiten(table).count() == 0 and whiten(table.limit(0)).count() == 0
