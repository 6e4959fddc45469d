"""Nearest neighbours found in blocks equal those of a plain computation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessel.operators.knn import _block_pairs, _parts, knn_join, nearest


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(5)
    candidates = rng.integers(0, 3, (900, 70)).astype(np.float32) / 3 + 50
    candidates[300:600] = candidates[:300]  # copies tie
    return np.concatenate([candidates[:40], rng.random((260, 70), np.float32) + 50]), candidates


def brute_force(queries, candidates, k):
    distance = np.sqrt(((queries[:, None].astype(float) - candidates[None]) ** 2).sum(2))
    order = np.argsort(distance, axis=1, kind="stable")[:, :k]
    return order, np.take_along_axis(distance, order, axis=1)


def test_neighbours_over_several_blocks(spark, vectors):
    queries, candidates = vectors
    sides = [spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(side)], f"{name} long, features array<float>")
             for side, name in ((queries, "query_id"), (candidates, "cand_id"))]
    joined = knn_join(*sides, 6, block_rows=64)
    # A row that is copied for every block of the other side makes the shuffle grow with the square of the rows.
    assert "Generate" not in joined._jdf.queryExecution().toString()
    got = sorted((r.query_id, r["rank"], r.cand_id, r.distance) for r in joined.collect())
    order, distance = brute_force(queries, candidates, 6)
    assert [g[:3] for g in got] == [(q, r + 1, order[q, r]) for q in range(len(queries)) for r in range(6)]
    assert np.allclose([g[3] for g in got], distance.ravel(), atol=1e-9)


def test_nearest_with_unusable_entries_and_few_candidates():
    candidates = np.array([[0.0, 1.0], [np.nan, 0.0], [np.inf, 0.0], [0.0, 1.0]])
    row, cand, distance = nearest(np.array([[0.0, 0.0]]), candidates, np.arange(4), 9)
    assert cand.tolist() == [0, 3, 2, 1] and distance[:3].tolist() == [1.0, 1.0, np.inf] and np.isnan(distance[3])


def test_merged_rows_grow_no_faster_than_the_queries():
    kept = [98 * growth * _parts(98 * growth, 586 * growth)[1] for growth in (1, 6, 36)]
    assert kept[1] <= 6 * kept[0] and kept[2] <= 36 * kept[0]
    assert _parts(1, 1) == (1, 1)


def test_a_task_gets_every_block_once(spark, vectors):
    sides = [spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(side)], "id long, __f array<float>") for side in vectors]
    sent = _block_pairs(*sides, 64).groupBy(F.spark_partition_id()).agg(
        F.count("cand_block"), F.count_distinct("cand_number"), F.count("query_block"), F.count_distinct("query_number"), F.count(F.lit(1))).collect()
    assert sent and all(c == nc and q == nq and pairs == nc * nq for _, c, nc, q, nq, pairs in sent)
