"""Whitens vectors along their principal components, with eigenvectors refined to double precision.

The covariance is summed in parallel over the distinct vectors. Its eigenvectors are found in single
precision, which is cheap, and corrected by matrix products in extended precision (Ogita and Aishima,
2018): every step about doubles the number of right digits. Eigenvectors whose eigenvalues lie too
close together for that are separated by solving the small problem that they span (the same authors,
2019).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessel.llm.tables import pin

#: Added to scaled entries; keeps them positive without changing any covariance.
OFFSET = 1_000_000
#: Components with a smaller share of the variance count as constant.
LEAST_SHARE = 1e-12


def refine(matrix: np.ndarray, vectors: np.ndarray, steps: int = 12) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (falling) and eigenvectors of a symmetric matrix from approximate eigenvectors."""
    a, x = matrix.astype(np.longdouble), vectors.astype(np.longdouble)
    eye = np.eye(len(a), dtype=np.longdouble)
    size = np.abs(a).sum(1).max()
    last = np.inf
    for _ in range(steps):
        defect = eye - x.T @ x
        turned = x.T @ a @ x
        values = np.diag(turned) / (1 - np.diag(defect))
        off = turned - np.diag(values)
        # Eigenvalues closer than this can't be told apart yet, or at all in the digits of the matrix.
        blur = max(2 * (np.sqrt((off**2).sum()) + size * np.sqrt((defect**2).sum())), 1e-15 * size)
        gap = values[None, :] - values[:, None]
        far = np.abs(gap) > blur
        upper = np.triu(np.where(far, (turned + values[None, :] * defect) / np.where(far, gap, 1), defect / 2))
        change = upper + np.tril(defect - upper.T, -1)  # keeps the vectors orthogonal however small a gap is
        x = x + x @ change
        order = np.argsort(-values)
        x, values = x[:, order], values[order]
        edges = [0, *(np.flatnonzero(values[:-1] - values[1:] > blur) + 1), len(values)]
        for low, high in zip(edges[:-1], edges[1:]):
            if high - low > 1:  # a cluster: solve the problem that its vectors span, less its mean
                own = x[:, low:high]
                inner = own.T @ (a @ own) - values[low:high].mean() * (own.T @ own)
                x[:, low:high] = own @ np.linalg.eigh(((inner + inner.T) / 2).astype(float))[1][:, ::-1]
        moved = float(np.abs(change).max())
        if moved < 1e-17 or (moved < 1e-12 and moved >= last):
            break
        last = moved
    x = x / np.sqrt((x**2).sum(0))
    values = ((a @ x) * x).sum(0)
    order = np.argsort(-values)
    return values[order].astype(float), x[:, order].astype(float)


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors as columns, to double precision."""
    scale = np.abs(matrix).max() or 1.0
    start = np.linalg.eigh((matrix / scale).astype(np.float32))[1]
    values, vectors = refine(matrix / scale, start)
    return values * scale, vectors


@dataclass
class Whitener:
    """What whitening needs to know of the distinct vectors: their number, sums and components."""

    n: int
    sums: np.ndarray  # long, exact
    values: np.ndarray
    vectors: np.ndarray  # one column per component
    trace: float
    identity_error: float = 0.0

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """Rows less their mean; whole numbers are subtracted first, which is exact."""
        whole = self.sums // self.n
        return (rows - whole).astype(float) - (self.sums - whole * self.n) / self.n

    def whiten(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.vectors / np.sqrt(self.values)

    def deviation(self, rows: np.ndarray) -> list[int]:
        """Sum over dimensions of (n * x - sum)^2, exactly."""
        apart = [int(v) for v in np.abs(rows * self.n - self.sums).max(0)] if len(rows) else []
        if sum(v * v for v in apart) < 2**63:
            return ((rows * self.n - self.sums) ** 2).sum(1).tolist()
        return [sum((int(x) * self.n - int(s)) ** 2 for x, s in zip(row, self.sums)) for row in rows]


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _products(rows: DataFrame, size: int, turn) -> np.ndarray:
    """The sum over all rows of the outer product of `turn(row)` with itself."""
    def partial(batches):
        total = None
        for batch in batches:
            part = turn(_matrix(batch.column(0), size))
            total = part.T @ part if total is None else total + part.T @ part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(list(total), pa.list_(pa.float64()))], ["at", "products"])

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, products in zip(batch.column(0).to_pylist(), batch.column(1)):
                sums[at] = sums.get(at, 0) + products.values.to_numpy()
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array(list(sums.values()), pa.list_(pa.float64()))], ["at", "products"])

    form = "at long, products array<double>"
    found = rows.select("x").mapInArrow(partial, form).repartition("at").mapInArrow(add, form).collect()  # a row per dimension
    return np.array([r["products"] for r in sorted(found)])


def fit(distinct: DataFrame, size: int, most: int) -> Whitener | None:
    """Learns up to `most` components from distinct vectors `x` of one dimension."""
    total = distinct.agg(F.count("*"), *[F.sum(F.col("x")[i]) for i in range(size)]).first()
    model = Whitener(total[0], np.array(total[1:], np.int64), np.zeros(0), np.zeros((size, 0)), 0.0)
    covariance = _products(distinct, size, model.centred) / model.n
    model.trace = float(np.trace(covariance))
    if model.trace <= 0:
        return None
    values, vectors = eigenvectors(covariance)
    kept = min(most, int((values > LEAST_SHARE * model.trace).sum()))
    model.values, model.vectors = values[:kept], vectors[:, :kept]
    model.identity_error = float(np.abs(_products(distinct, size, model.whiten) / model.n - np.eye(kept)).max())
    return model


def whiten(vectors: DataFrame, most: int = 16, scale: int = 64, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """A row for each vector and each of its first `most` whitened components.

    Entries become x = floor(scale * entry) + 1,000,000. Components are fitted on the distinct x, so
    repeated rows don't count twice, and are numbered from 1 by falling variance. Returns the id,
    `component`, `n` (distinct vectors), `deviation` (sum over dimensions of (n * x - sum)^2, exact),
    `whitened`, `explained` (the component's share of the variance) and `identity_error` (how far the
    covariance of the whitened vectors is from the identity at most).

    Vectors that are null, empty, or hold a null, NaN or infinite entry are left out. Vectors of
    another dimension are whitened among themselves. Components without variance are not returned,
    so equal vectors alone give no rows, nor does an empty table. Other columns are not read.
    """
    spark = vectors.sparkSession
    vector = F.col(f"`{vector_column}`")
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    rows = (
        vectors.select(F.col(f"`{id_column}`").alias(id_column), vector.alias("v")).where((F.size("v") > 0) & F.forall("v", finite))
        .select(id_column, F.transform("v", lambda c: F.floor(c.cast("double") * scale) + OFFSET).alias("x"))
    )
    distinct = pin(rows.select("x").distinct())
    models = {}
    for size in [r[0] for r in distinct.select(F.size("x")).distinct().collect()]:
        model = fit(distinct.where(F.size("x") == size), size, most)
        if model:
            models[size] = model
    known = spark.sparkContext.broadcast(models)
    schema = T.StructType([rows.schema[id_column], *T.StructType.fromDDL(
        "component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double").fields])

    def run(batches):
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy(zero_copy_only=False)
            for size, model in known.value.items():
                for at in np.array_split(np.flatnonzero(sizes == size), 1 + len(sizes) // 4096):
                    part, kept = _matrix(batch.column(1).take(pa.array(at)), size), len(model.values)
                    repeat = np.repeat(np.arange(len(at)), kept)
                    deviation = pa.array(model.deviation(part), pa.decimal128(38, 0))
                    each = lambda values: pa.array(np.tile(values, len(at)))
                    yield pa.RecordBatch.from_arrays([
                        batch.column(0).take(pa.array(at[repeat])), each(np.arange(1, kept + 1, dtype=np.int32)), pa.array(np.full(len(repeat), model.n)),
                        deviation.take(pa.array(repeat)), pa.array(model.whiten(part).ravel()), each(model.values / model.trace),
                        pa.array(np.full(len(repeat), model.identity_error))], schema.names)

    return rows.mapInArrow(run, schema)
