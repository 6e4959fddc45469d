"""Exact top-k search by inner product, pruned by vector length and by rotated partial sums.

A rotation from the singular vectors of all data moves most of each product into the first few
coordinates. Candidates are taken from long to short. Their leading coordinates give a partial
product, and by Cauchy-Schwarz the rest adds at most the product of the residual lengths; a
candidate whose bound is under the query's k-th best score so far is never computed in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors in a block of candidates and in a block of queries; each pair of blocks is one task.
CANDIDATES, QUERIES = 8192, 16384


def _gram(batches):
    """The sum of the outer products of a partition's vectors, by dimension."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for size, rows in _by_dimension(batch.column(0)):
            sums[size] = sums.get(size, 0) + rows.T.astype(float) @ rows
    for size, total in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([size] * size * size), pa.array(np.arange(size * size)), pa.array(total.ravel())], ["size", "at", "value"])


def _by_dimension(vectors: pa.Array):
    sizes = np.asarray(pc.list_value_length(vectors))
    for size in np.unique(sizes):
        rows = vectors.filter(pa.array(sizes == size)).flatten().to_numpy(zero_copy_only=False)
        yield int(size), rows.reshape(-1, size)


class TopK:
    """The k best candidates of each query so far: higher scores first, then lower ids."""

    def __init__(self, n_queries: int, k: int):
        self.k, self.least = k, np.full(n_queries, -np.inf)
        self.query, self.id, self.score = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        query, ids, scores = np.append(self.query, query), np.append(self.id, ids), np.append(self.score, scores)
        order = np.lexsort((ids, -scores, query))
        query, ids, scores = query[order], ids[order], scores[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = rank < self.k
        self.query, self.id, self.score = query[best], ids[best], scores[best]
        last = rank == self.k - 1
        self.least[query[last]] = scores[last]


def search(query_ids, queries, ids, vectors, rotation, k: int, step: int = 2048) -> TopK:
    """The k highest integer inner products of each query with the candidates that are not itself.

    Coordinates are added in stages. As soon as few candidates can still reach a query's k-th score,
    these alone are computed in whole numbers; where nothing prunes, all stages run.
    """
    norms = lambda v: np.sqrt((v.astype(np.float64) ** 2).sum(1)).astype(np.float32)
    lengths = norms(vectors)
    order = np.argsort(-lengths, kind="stable")
    ids, vectors, lengths = ids[order], vectors[order], lengths[order]
    turned_queries, turned, query_lengths = (queries @ rotation).astype(np.float32), (vectors @ rotation).astype(np.float32), norms(queries)
    size = vectors.shape[1]
    stages = sorted({max(1, size // 4), max(1, size // 2), size})
    rest = {end: (norms(turned_queries[:, end:]), norms(turned[:, end:])) for end in stages}
    best = TopK(len(queries), k)
    for start in range(0, len(ids), step):
        part = slice(start, start + step)
        slack = 1e-5 * (query_lengths * lengths[start]) + 1e-3  # over the rounding error of the sums
        open_rows = np.flatnonzero(query_lengths * lengths[start] + slack >= best.least)
        for rows in np.array_split(open_rows, max(1, -(-len(open_rows) // 512))):
            least, begin, product = (best.least[rows] - slack[rows]).astype(np.float32), 0, np.float32(0)
            for end in stages:
                product = product + turned_queries[rows, begin:end] @ turned[part, begin:end].T
                able = product + np.outer(rest[end][0][rows], rest[end][1][part]) >= least[:, None]
                begin = end
                if np.count_nonzero(able) < 0.01 * able.size:
                    break
            else:
                if able.shape[1] > k + 1:  # one more, as the query may be among them
                    floor = np.partition(product, -k - 1, axis=1)[:, -k - 1] if np.isneginf(least).any() else least
                    able &= product >= np.maximum(least, floor - 2 * slack[rows])[:, None]
            q, c = np.nonzero(able)
            for at in range(0, len(q), 1 << 18):
                some_q, some_c = rows[q[at:at + (1 << 18)]], start + c[at:at + (1 << 18)]
                other = query_ids[some_q] != ids[some_c]
                some_q, some_c = some_q[other], some_c[other]
                best.add(some_q, ids[some_c], np.einsum("ij,ij->i", queries[some_q], vectors[some_c]))
    return best


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 20, scale: int = 64, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The k highest inner products of every query row with all other rows, exactly.

    Components become floor(scale * x), so scores are integers. Returns `query_id`, `rank` from 1,
    `vec_id` and `score`; ties go to the smaller id, and a query with fewer candidates returns all.
    Vectors that are null, empty, or hold a null, NaN or infinite component take no part, nor do
    rows without an id. Rows are compared only with rows of the same dimension and another id, so a
    repeated row is a candidate twice for others and never for itself.
    """
    vector = F.col(f"`{vector_column}`")
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = (
        vectors.select(F.col(f"`{id_column}`").cast("long").alias("id"), vector.alias("v"), is_query.alias("is_query"))
        .where(F.col("id").isNotNull() & (F.size("v") > 0) & F.forall("v", finite))
        .select("id", "is_query", F.transform("v", lambda x: F.floor(x.cast("double") * scale)).alias("v"), F.size("v").alias("size"))
    )
    sums = rows.select("v").mapInArrow(_gram, "size long, at long, value double").groupBy("size", "at").agg(F.sum("value").alias("value")).collect()
    rotations = {}  # one square matrix per dimension, however many rows there are
    for size in {r["size"] for r in sums}:
        gram = np.zeros(size * size)
        for r in sums:
            if r["size"] == size:
                gram[r["at"]] = r["value"]
        rotations[size] = np.linalg.eigh(gram.reshape(size, size))[1][:, ::-1]
    n, n_queries = rows.agg(F.count("*"), F.count_if("is_query")).first()
    n_blocks, n_query_blocks = max(1, -(-n // CANDIDATES)), max(1, -(-n_queries // QUERIES))
    block = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    asked = rows.where("is_query").select("id", "v", "size", block(n_query_blocks).alias("q"), every(n_blocks).alias("c"))
    held = rows.select("id", "v", "size", block(n_blocks).alias("c"), every(n_query_blocks).alias("q"))

    def pair(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        if not queries.num_rows or not candidates.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})
        size = queries["size"][0].as_py()
        matrix = lambda table: table["v"].combine_chunks().flatten().to_numpy().reshape(-1, size)
        ids = queries["id"].to_numpy()
        best = search(ids, matrix(queries), candidates["id"].to_numpy(), matrix(candidates), rotations[size], k)
        return pa.table({"query_id": ids[best.query], "vec_id": best.id, "score": best.score})

    found = asked.groupBy("size", "q", "c").cogroup(held.groupBy("size", "q", "c")).applyInArrow(lambda a, b: pair(a, b), "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
