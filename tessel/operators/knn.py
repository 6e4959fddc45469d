"""Exact k-nearest-neighbour joins and majority votes.

Cost is quadratic by nature, so every task compares a bounded block of queries with a bounded block
of candidates and keeps only the k best of each query; no pair list is ever materialised.

Within groups (a feed's batch, a file) queries and candidates are hashed into blocks of about
``block_rows`` rows, every pair of blocks is one Arrow task, and a final rank merges what they keep.
Groups that are small by design need no blocks and no merge. Without groups each side is packed
into blocks once. A task holds a bounded part of the queries, and a cross join hands it candidate blocks one
after another. The more parts the queries have, the fewer the candidates are cut into, so that what is
shuffled and merged grows with the rows, not with the pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from .rows import spread

DEFAULT_BLOCK_ROWS = 2048
WIDE = 64  # vectors from so many entries on are compared in single precision first
#: Blocks of queries that a task holds at most.
PART_BLOCKS = 12
#: A packed side of few rows is split into up to so many parts of at least so many rows.
SMALL_PARTS, SMALL_ROWS = 4, 256
#: Pairs of blocks that make a task of their own, until there are so many tasks.
TASK_PAIRS, TASKS = 32, 120


def arrow_matrix(col: pa.ChunkedArray | pa.Array, n: int) -> np.ndarray:
    """A list<double/float> Arrow column as an (n, d) float64 matrix; all rows must share d."""
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    if n == 0:
        return np.zeros((0, 0))
    flat = np.asarray(col.flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
    if flat.size % n:
        raise ValueError("feature vectors differ in length")
    return flat.reshape(n, flat.size // n)


def nearest(queries: np.ndarray, candidates: np.ndarray, order: np.ndarray, k: int,
            limit: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest candidates of every query: query row, candidate row and distance.

    They are sorted by query row, distance and ``order``. ``limit`` has a distance per query beyond which
    candidates don't matter, infinity for none.
    """
    if queries.shape[1] != candidates.shape[1]:
        raise ValueError("query and candidate vectors differ in length")
    n, width = candidates.shape
    k = min(k, n)
    limit = np.full(len(queries), np.inf) if limit is None else limit
    with np.errstate(invalid="ignore", over="ignore"):
        lengths = np.square(candidates).sum(1)
        longest = lengths[np.isfinite(lengths)].max(initial=0.0)
    # Products of wide vectors take most of the time, and half of it in single precision.
    single = width >= WIDE and np.isfinite(lengths).all() and longest < 1e30
    kind, rounding = (np.float32, (width + 16) * 2.0 ** -23) if single else (np.float64, 1e-9)
    turned, added = (-2.0 * candidates.T).astype(kind), lengths.astype(kind)
    found = []
    step = max(1, (1 << 20) // n)
    for s in range(0, len(queries), step):
        q, reach = queries[s:s + step], np.square(limit[s:s + step])
        # Candidates are chosen by the expanded form of the squared distance, with a margin for its
        # rounding, and then measured exactly, so ties and tiny distances stay exact.
        with np.errstate(invalid="ignore", over="ignore"):
            own = np.square(q).sum(1)
            rough = q.astype(kind) @ turned
            rough += added
            rough += own.astype(kind)[:, None]
            if not np.isfinite(rough.sum(dtype=np.float64)):
                rough[np.isnan(rough)] = np.inf
        unbounded = ~np.isfinite(reach)
        if unbounded.any():
            reach[unbounded] = np.partition(rough[unbounded], k - 1, axis=1)[:, k - 1]
        margin = rounding * 2 * (np.where(np.isfinite(own), own, 0.0) + longest) + 1e-12
        row, cand = np.divmod(np.flatnonzero(rough <= np.nextafter((reach + margin).astype(kind), kind(np.inf))[:, None]), n)
        exact = np.empty(len(row))
        piece = max(1, 1_000_000 // max(1, width))
        with np.errstate(invalid="ignore", over="ignore"):
            for p in range(0, len(row), piece):
                exact[p:p + piece] = np.sqrt(np.square(candidates[cand[p:p + piece]] - q[row[p:p + piece]]).sum(1))
        found.append(_first_k(row + s, cand, exact, order, k))
    return tuple(np.concatenate(part) for part in zip(*found))


def _first_k(row: np.ndarray, cand: np.ndarray, distance: np.ndarray, order: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k first candidates of every row by distance and ``order``."""
    at = np.lexsort((order[cand], distance, row))
    row = row[at]
    keep = np.arange(len(row)) - np.searchsorted(row, row) < k
    return row[keep], cand[at[keep]], distance[at[keep]]


def _block_topk(k: int, by: Sequence[str], qid: str, corder: str, payload: Sequence[str], out_schema: pa.Schema):
    """Compares two blocks; adds the rank if the schema has one."""
    def topk(qt: pa.Table, ct: pa.Table) -> pa.Table:
        if qt.num_rows == 0 or ct.num_rows == 0:
            return out_schema.empty_table()
        order = np.asarray(ct.column(corder).to_numpy(), dtype=np.int64)
        row, cand, distance = nearest(arrow_matrix(qt.column("__f"), qt.num_rows), arrow_matrix(ct.column("__f"), ct.num_rows), order, k)
        cols = {c: qt.column(c).take(pa.array(row)) for c in [*by, qid]}
        cols |= {c: ct.column(c).take(pa.array(cand)) for c in payload}
        cols |= {corder: pa.array(order[cand]), "distance": pa.array(distance)}
        if "rank" in out_schema.names:
            cols["rank"] = pa.array((np.arange(len(row)) - np.searchsorted(row, row) + 1).astype(np.int32))
        return pa.table({name: cols[name] for name in out_schema.names}).cast(out_schema)

    return topk


def pack(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Rows in blocks of up to ``size``, each an Arrow stream in one cell."""
    waiting, held = [], 0
    for rb in batches:
        for start in range(0, rb.num_rows, size):
            piece = rb.slice(start, size)
            if held and held + piece.num_rows > size:
                yield _cell(waiting)
                waiting, held = [], 0
            waiting.append(piece)
            held += piece.num_rows
    if held:
        yield _cell(waiting)


def unpack(cell: pa.Scalar) -> pa.Table:
    # A copy, as the memory of the cell's whole batch would be kept otherwise.
    return pa.ipc.open_stream(cell.as_py()).read_all()


def _cell(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    table = pa.Table.from_batches(batches).combine_chunks()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return pa.RecordBatch.from_arrays([pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["block"])


def _block_count(n: int, block_rows: int) -> int:
    # Small tables are still split, so that several tasks share the work.
    return max(1, -(-n // block_rows), min(SMALL_PARTS, n // SMALL_ROWS))


def _parts(query_blocks: int, cand_blocks: int) -> tuple[int, int]:
    """Into how many parts queries and candidates are dealt; every pair of parts is a task.

    Each part of the candidates keeps k rows of every query for the merge, so there are only as many as
    give the tasks enough to share.
    """
    queries = max(min(SMALL_PARTS, query_blocks), -(-query_blocks // PART_BLOCKS))
    tasks = min(TASKS, -(-query_blocks * cand_blocks // TASK_PAIRS))
    return queries, min(cand_blocks, max(1, -(-tasks // queries)))


def _block_pairs(queries: DataFrame, candidates: DataFrame, block_rows: int) -> DataFrame:
    """Every block of candidates beside every block of queries, each with its number.

    A task meets the queries of its part anew for each block of candidates. A block is handed over only
    in its first pair and is null in the others, as copying it for every pair would take most of the time.
    """
    sides, counts = [], []
    for rows in (queries, candidates):
        n = rows.count()
        counts.append(_block_count(n, block_rows))
        size = max(1, -(-n // counts[-1]))
        sides.append(rows.mapInArrow(lambda batches, size=size: pack(batches, size), "block binary"))
    (q, c), (nq, nc) = sides, _parts(*counts)
    q, c = (side.repartition(n).withColumn("number", F.monotonically_increasing_id()) for side, n in ((q, nq), (c, nc)))
    # A broadcast could turn the order of the pairs around, so the hint rules it out.
    pairs = c.toDF("cand_block", "cand_number").crossJoin(q.toDF("query_block", "query_number").hint("shuffle_replicate_nl"))
    leads = lambda number: F.col(number).bitwiseAND((1 << 33) - 1) == 0  # the first of its part
    return pairs.select(F.when(leads("query_number"), F.col("cand_block")).alias("cand_block"), "cand_number",
                        F.when(leads("cand_number"), F.col("query_block")).alias("query_block"), "query_number")


def _cross_topk(k: int, qid: str, corder: str, payload: Sequence[str], out_schema: pa.Schema):
    """Walks over pairs of blocks and keeps the best so far of every query of the task."""
    def meet(held: dict, block: pa.Table, features: np.ndarray) -> None:
        q, limit, best = held["q"], held["limit"], held["best"]
        row, cand, distance = nearest(q, features, block[corder].to_numpy(), k, limit)
        if best is not None and not len(row):
            return
        kept = block.select([corder, *payload]).take(pa.array(cand))
        if best is not None:
            row, distance = np.concatenate([best[0], row]), np.concatenate([best[1], distance])
            kept = pa.concat_tables([best[2], kept]).combine_chunks()
            row, at, distance = _first_k(row, np.arange(len(row)), distance, kept[corder].to_numpy(), k)
            kept = kept.take(pa.array(at))
        held["best"] = row, distance, kept
        full = np.flatnonzero(np.bincount(row, minlength=len(q)) == k)
        limit[full] = distance[np.searchsorted(row, full, side="right") - 1]
        limit[np.isnan(limit)] = np.inf

    def walk(batches):
        queries, last = {}, None
        for rb in batches:
            for cand_block, cand_number, query_block, query_number in zip(rb.column(0), rb.column(1).to_pylist(), rb.column(2), rb.column(3).to_pylist()):
                if cand_number != last:
                    last, block = cand_number, unpack(cand_block)
                    features = arrow_matrix(block["__f"], block.num_rows)
                if query_number not in queries:
                    own = unpack(query_block)
                    q = arrow_matrix(own["__f"], own.num_rows)
                    queries[query_number] = {"ids": own[qid], "q": q, "limit": np.full(len(q), np.inf), "best": None}
                meet(queries[query_number], block, features)
        for held in queries.values():
            row, distance, kept = held["best"]
            yield from pa.table({qid: held["ids"].take(pa.array(row)), "distance": pa.array(distance), **{c: kept[c] for c in [corder, *payload]}}).select(
                out_schema.names).cast(out_schema).combine_chunks().to_batches()

    return walk


def knn_join(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    by: Sequence[str] = (),
    query_id: str = "query_id",
    cand_order: str = "cand_id",
    features: str = "features",
    payload: Sequence[str] = (),
    block_rows: int | None = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Exact k nearest candidates of every query, closest first, ties by lower ``cand_order``.

    ``queries`` needs ``by + [query_id, features]``; ``candidates`` needs
    ``by + [cand_order, features] + payload``, where ``cand_order`` is a long unique within its
    group. Distances are unscaled Euclidean, in doubles. Returns
    ``by + [query_id, rank, cand_order, distance] + payload``; fewer than k candidates gives all.

    ``block_rows`` bounds the rows of either side that a task compares. None says that the groups
    are small by design: each is then compared whole, which saves merging.
    """
    by = list(by)
    payload = list(payload)
    if k <= 0:
        raise ValueError("k must be positive")
    if block_rows is None and not by:
        raise ValueError("rows without groups are compared in blocks")
    # Fresh aliases keep the two sides distinct when both derive from one DataFrame.
    q = queries.select(*[F.col(b).alias(b) for b in by], F.col(query_id).alias(query_id), F.col(features).cast("array<double>").alias("__f"))
    c = candidates.select(
        *[F.col(b).alias(b) for b in by],
        F.col(cand_order).alias(cand_order),
        F.col(features).cast("array<double>").alias("__f"),
        *[F.col(p).alias(p) for p in payload],
    )

    qschema = dict((f.name, f) for f in q.schema.fields)
    cschema = dict((f.name, f) for f in c.schema.fields)
    out_fields = [qschema[b] for b in by] + [
        qschema[query_id],
        T.StructField(cand_order, T.LongType(), False),
        T.StructField("distance", T.DoubleType(), False),
    ] + [cschema[p] for p in payload]
    names = [*by, query_id, "rank", cand_order, "distance", *payload]
    if block_rows is None:
        ranked = T.StructType([*out_fields, T.StructField("rank", T.IntegerType(), False)])
        compare = _block_topk(k, by, query_id, cand_order, payload, to_arrow_schema(ranked))
        return spread(q, by).groupBy(*by).cogroup(spread(c, by).groupBy(*by)).applyInArrow(compare, ranked).select(*names)

    out_struct = T.StructType(out_fields)
    if by:
        partial = _compare_blocks(q, c, by, query_id, cand_order, block_rows, _block_topk(k, by, query_id, cand_order, payload, to_arrow_schema(out_struct)), out_struct)
    else:
        # Blocks keep the vectors in the type that they come in.
        q = queries.select(query_id, F.col(features).alias("__f"))
        c = candidates.select(cand_order, F.col(features).alias("__f"), *payload)
        partial = _block_pairs(q, c, block_rows).mapInArrow(_cross_topk(k, query_id, cand_order, payload, to_arrow_schema(out_struct)), out_struct)
    w = Window.partitionBy(*by, query_id).orderBy("distance", cand_order)
    return partial.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k).select(*names)


def _compare_blocks(q: DataFrame, c: DataFrame, by: list[str], query_id: str, cand_order: str, block_rows: int, compare, schema: T.StructType) -> DataFrame:
    """Cuts the groups of both sides into blocks and compares every pair of blocks of a group."""
    nq = q.groupBy(*by).agg(F.count(F.lit(1)).alias("__nq"))
    nc = c.groupBy(*by).agg(F.count(F.lit(1)).alias("__nc"))
    # A row per group, so that joins with it don't shuffle the vectors.
    blocks = nq.join(nc, by).select(
        *by,
        F.ceil(F.col("__nq") / F.lit(block_rows)).cast("int").alias("__nbq"),
        F.ceil(F.col("__nc") / F.lit(block_rows)).cast("int").alias("__nbc"),
    )
    qb = (
        q.join(F.broadcast(blocks), by)
        .withColumn("__qb", F.pmod(F.xxhash64(F.col(query_id)), F.col("__nbq")).cast("int"))
        .withColumn("__cb", F.explode(F.sequence(F.lit(0), F.col("__nbc") - 1)))
        .drop("__nbq", "__nbc")
    )
    cb = (
        c.join(F.broadcast(blocks), by)
        .withColumn("__cb", F.pmod(F.xxhash64(F.col(cand_order)), F.col("__nbc")).cast("int"))
        .withColumn("__qb", F.explode(F.sequence(F.lit(0), F.col("__nbq") - 1)))
        .drop("__nbq", "__nbc")
    )
    keys = [*by, "__qb", "__cb"]
    return spread(qb, keys).groupBy(*keys).cogroup(spread(cb, keys).groupBy(*keys)).applyInArrow(compare, schema)


def majority_vote(neighbours: DataFrame, keys: Sequence[str], label: str = "label", rank: str = "rank") -> DataFrame:
    """Most frequent ``label`` among each query's neighbours.

    A tie in count goes to the label that reaches the count first in neighbour order, i.e. the
    one whose last counted neighbour has the smallest rank. Returns ``keys + [prediction]``.
    """
    keys = list(keys)
    counts = neighbours.groupBy(*keys, label).agg(F.count(F.lit(1)).alias("__c"), F.max(rank).alias("__r"))
    return counts.groupBy(*keys).agg(
        F.max_by(F.col(label), F.struct(F.col("__c"), (-F.col("__r")).alias("__nr"))).alias("prediction")
    )
