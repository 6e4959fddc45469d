"""Hopfield associative memory over ±1 patterns.

Weights are ``W = XᵀX / N`` with a zero diagonal, for N stored patterns X. Recall never builds
W: the integer field ``N·W·s = Xᵀ(X·s) − N·s`` is exact, so a zero field is detected exactly,
and the model shipped to executors is the N×P pattern matrix rather than the P×P weights.
Rows are independent, so recall is a map stage over Arrow batches with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .knn import arrow_matrix

MAX_PATTERNS = 10_000
STATE_ROWS = 256  # states that are updated together; a task's memory depends on them, not on its rows


def weights(patterns: DataFrame, pattern_id: str = "label", pixels: str = "pixels") -> DataFrame:
    """All P² weights (i, j, weight) of the memory storing the Boolean ``pixels`` patterns."""
    n = patterns.count()
    if n == 0:
        raise ValueError("no patterns to store")
    x = patterns.select(pattern_id, F.posexplode(pixels).alias("i", "v")).select(
        pattern_id, F.col("i").cast("int").alias("i"), F.when(F.col("v"), 1).otherwise(-1).alias("x")
    )
    y = x.select(pattern_id, F.col("i").alias("j"), F.col("x").alias("y"))
    prod = x.join(y, pattern_id).groupBy("i", "j").agg(F.sum(F.col("x") * F.col("y")).alias("__s"))
    return prod.select(
        "i", "j", F.when(F.col("i") == F.col("j"), F.lit(0.0)).otherwise(F.col("__s") / F.lit(float(n))).alias("weight")
    )


class HopfieldMemory:
    """Stored ±1 patterns; a model of at most ``MAX_PATTERNS`` rows, broadcast for recall."""

    def __init__(self, patterns: np.ndarray):
        self.patterns = np.asarray(patterns, dtype=np.int64)

    @classmethod
    def fit(cls, patterns: DataFrame, pixels: str = "pixels", order: str | None = None) -> "HopfieldMemory":
        rows = patterns.select(pixels, *( [order] if order else [])).limit(MAX_PATTERNS + 1).collect()
        if len(rows) > MAX_PATTERNS:
            raise ValueError(f"more than {MAX_PATTERNS} patterns")
        if not rows:
            raise ValueError("no patterns to store")
        if order:
            rows = sorted(rows, key=lambda r: r[order])
        x = np.array([[1 if v else -1 for v in r[pixels]] for r in rows], dtype=np.int64)
        return cls(x)

    def _fields(self, s: np.ndarray) -> np.ndarray:
        x = self.patterns
        return (s @ x.T) @ x - x.shape[0] * s

    def step_bool(self, s: np.ndarray) -> np.ndarray:
        """One synchronous update of ±1 states; a zero field gives true (+1)."""
        return np.where(self._fields(s) >= 0, 1, -1)

    def step_real(self, s: np.ndarray) -> np.ndarray:
        """sign of the field: 1, -1, or 0 for a zero field."""
        return np.sign(self._fields(s))

    def recall(self, s: np.ndarray, max_steps: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Iterate until S_k = S_{k-1} ('fixed') or S_k = S_{k-2} ('cycle'); else 'limit'.

        Returns the state S_k, the status and k for every row.
        """
        n = s.shape[0]
        out = s.copy()
        status = np.full(n, "limit", dtype=object)
        steps = np.full(n, max_steps, dtype=np.int32)
        active = np.arange(n)
        prev2 = None
        prev = s.copy()
        for k in range(1, max_steps + 1):
            if active.size == 0:
                break
            cur = self.step_bool(prev)
            fixed = (cur == prev).all(axis=1)
            cycle = (~fixed & (cur == prev2).all(axis=1)) if prev2 is not None else np.zeros_like(fixed)
            done = fixed | cycle
            out[active[done]] = cur[done]
            status[active[done]] = np.where(fixed[done], "fixed", "cycle")
            steps[active[done]] = k
            keep = ~done
            prev2, prev, active = prev[keep], cur[keep], active[keep]
        out[active] = prev
        return out, status, steps


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``STATE_ROWS``."""
    for rb in batches:
        for start in range(0, rb.num_rows, STATE_ROWS):
            yield rb.slice(start, STATE_ROWS)


def _states(tbl: pa.Table, pixels: str) -> np.ndarray:
    col = tbl.column(pixels).combine_chunks()
    flat = np.asarray(col.flatten().to_numpy(zero_copy_only=False))
    n = tbl.num_rows
    if n == 0:
        return np.zeros((0, 0), dtype=np.int64)
    return np.where(flat.astype(bool), 1, -1).astype(np.int64).reshape(n, -1)


def _list_array(values: np.ndarray, typ: pa.DataType) -> pa.Array:
    n, p = values.shape
    offsets = pa.array(np.arange(0, (n + 1) * p, p, dtype=np.int32) if n else np.zeros(1, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(values.ravel(), typ))


def run(df: DataFrame, memory: HopfieldMemory, mode: str, id_col: str = "image_id", pixels: str = "pixels", max_steps: int = 1000) -> DataFrame:
    """Apply the memory to every row's Boolean ``pixels``.

    ``mode`` is 'step' (pixels), 'step_real' (state: doubles in {-1, 0, 1}) or 'recall'
    (pixels, status, steps).
    """
    sc = df.sparkSession.sparkContext
    model = sc.broadcast(memory.patterns)
    src = df.select(F.col(id_col).cast("long").alias(id_col), pixels)
    if mode == "step":
        schema = T.StructType([T.StructField(id_col, T.LongType()), T.StructField("pixels", T.ArrayType(T.BooleanType()))])
    elif mode == "step_real":
        schema = T.StructType([T.StructField(id_col, T.LongType()), T.StructField("state", T.ArrayType(T.DoubleType()))])
    elif mode == "recall":
        schema = T.StructType([
            T.StructField(id_col, T.LongType()),
            T.StructField("pixels", T.ArrayType(T.BooleanType())),
            T.StructField("status", T.StringType()),
            T.StructField("steps", T.IntegerType()),
        ])
    else:
        raise ValueError(f"unknown mode {mode!r}")

    def apply(batches):
        mem = HopfieldMemory(model.value)
        for rb in _pieces(batches):
            tbl = pa.Table.from_batches([rb])
            s = _states(tbl, pixels)
            ids = tbl.column(id_col).combine_chunks()
            if mode == "step":
                yield pa.RecordBatch.from_arrays([ids, _list_array(mem.step_bool(s) > 0, pa.bool_())], names=[id_col, "pixels"])
            elif mode == "step_real":
                yield pa.RecordBatch.from_arrays([ids, _list_array(mem.step_real(s).astype(np.float64), pa.float64())], names=[id_col, "state"])
            else:
                out, status, steps = mem.recall(s, max_steps)
                yield pa.RecordBatch.from_arrays(
                    [ids, _list_array(out > 0, pa.bool_()), pa.array(status.astype(str)), pa.array(steps, pa.int32())],
                    names=[id_col, "pixels", "status", "steps"],
                )

    return src.mapInArrow(apply, schema)
