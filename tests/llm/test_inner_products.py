import numpy as np
from pyspark.sql import functions as F

from tessel.llm.inner_products import search, top_inner_products


def brute(ids, vectors, queries, k):
    out = []
    for i in queries:
        found = sorted((-int(vectors[i] @ vectors[j]), int(ids[j])) for j in range(len(ids)) if ids[j] != ids[i])[:k]
        out += [(int(ids[i]), rank, other, -score) for rank, (score, other) in enumerate(found, 1)]
    return out


def test_search_with_and_without_pruning():
    rng = np.random.default_rng(1)
    for scale in (np.ones(12), 3.0 ** -np.arange(12)):
        vectors = np.floor(rng.normal(size=(900, 12)) * scale * 60 * rng.gamma(1, 1, (900, 1))).astype(np.int64)
        vectors[5:60] = vectors[4]
        ids = rng.permutation(900)
        rotation = np.linalg.eigh((vectors.T @ vectors).astype(float))[1][:, ::-1]
        best = search(ids[:50], vectors[:50], ids, vectors, rotation, 7, step=100)
        got = list(zip(ids[best.query].tolist(), best.id.tolist(), best.score.tolist()))
        assert got == [(q, v, s) for q, _, v, s in brute(ids, vectors, range(50), 7)]


def test_top_k_with_odd_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=6).round(1).tolist()) for i in range(80)] + [(80, None), (100, [None] * 6), (120, [float("nan")] * 6), (140, [float("inf")] * 6), (160, []), (180, [1.0])]
    table = spark.createDataFrame([(i, v, "clash") for i, v in rows], "vec_id long, embedding array<double>, score string")
    got = sorted(tuple(r) for r in top_inner_products(table, F.col("vec_id") % 20 == 0, k=5).collect())
    vectors = np.floor(64 * np.array([v for _, v in rows[:80]])).astype(np.int64)
    assert got == brute(np.arange(80), vectors, range(0, 80, 20), 5)
    assert top_inner_products(table.limit(0), F.lit(True)).count() == 0
