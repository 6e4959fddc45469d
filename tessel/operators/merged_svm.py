"""Kernel classifiers on tables of any size: parts are fitted where they lie, and support vectors merged.

Each task fits the rows that it reads, key by key. Only the support vectors of these parts travel on, and
are fitted together with those of other parts until one model per key is left (Graf et al., 2004). Rows
that were dropped on the way may still matter, so the model is then held against all rows: those inside
its margin join the support vectors and it is fitted again, until there are none. What remains is the
optimum for the whole table. The support vectors of one key must fit in a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import svm
from .knn import arrow_matrix
from .rows import pin, spread

#: Rows of a key that are fitted together before merging; their kernel matrix fits in memory.
PART_ROWS = svm.MATRIX_ROWS
#: Parts that one merge brings together at least.
FAN_IN = 4
#: How far inside the margin a row may lie and still count as right.
TOLERANCE = 1e-4

MODEL_FIELDS = ("part long", "id long", "features {kind}", "label boolean", "coef double", "intercept double")


def _model(kernel: svm.Kernel, rows: pa.Table) -> svm.SvmModel:
    """The model that a key's rows describe; a single row without a coefficient stands for a constant."""
    coef = rows["coef"].to_numpy(zero_copy_only=False)
    x = arrow_matrix(rows["features"], rows.num_rows)
    if np.isnan(coef.astype(float)).any():
        return svm.SvmModel(kernel, x[:0], np.zeros(0), 0.0, np.zeros(0, np.int64), constant=rows["label"][0].as_py())
    return svm.SvmModel(kernel, x, coef, rows["intercept"][0].as_py(), np.arange(len(coef)))


def _fit(rows: pa.Table, part: int, kernel: svm.Kernel, C: float, names: list[str]) -> pa.Table:
    """The support vectors of a fit, or one row of its only label."""
    rows = rows.sort_by("id").combine_chunks()
    model = svm.fit(arrow_matrix(rows["features"], rows.num_rows), rows["label"].to_numpy(zero_copy_only=False), kernel, C)
    constant = model.constant is not None
    kept = rows.take(pa.array([0] if constant else model.support))
    n = kept.num_rows
    added = {"part": pa.array([part] * n, pa.int64()), "coef": pa.array([None] if constant else model.coef, pa.float64()),
             "intercept": pa.array([None if constant else float(model.b)] * n, pa.float64())}
    return pa.table({name: added[name] if name in added else kept[name] for name in names})


def _fit_parts(kernel: svm.Kernel, C: float, names: list[str], key: str, part_rows: int, expand):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, waiting, size = TaskContext.get().partitionId() << 32, [], 0

        def finish():
            nonlocal part, waiting, size
            rows = expand(pa.Table.from_batches(waiting)).combine_chunks()
            keys = rows[key].combine_chunks().dictionary_encode()
            order = np.argsort(keys.indices.to_numpy(), kind="stable")
            for at in np.split(order, np.flatnonzero(np.diff(keys.indices.to_numpy()[order])) + 1):
                yield from _fit(rows.take(pa.array(at)), part, kernel, C, names).to_batches()
            part, waiting, size = part + 1, [], 0

        for batch in batches:
            for start in range(0, batch.num_rows, part_rows):
                piece = batch.slice(start, part_rows)
                if size and size + piece.num_rows > part_rows:
                    yield from finish()
                waiting.append(piece)
                size += piece.num_rows
        if size:
            yield from finish()
    return run


def _merge(state: DataFrame, key: str, kernel: svm.Kernel, C: float, part_rows: int) -> DataFrame:
    """Fits the parts of every key together, a few at a time, until each key has one."""
    names = state.columns
    while True:
        parts = state.groupBy(key).agg(F.countDistinct("part").alias("parts"), F.count("*").alias("n"))
        left = F.least(F.ceil(F.col("parts") / FAN_IN), F.ceil(F.col("n") / part_rows))
        parts = pin(parts.select(key, F.when(F.col("parts") > 1, left).alias("left")))
        if parts.where("left is not null").isEmpty():
            return state
        dealt = state.join(parts, key)
        # Parts stay whole, as a part of one label alone is a single row.
        merging = dealt.where("left is not null").withColumn("part", F.expr("pmod(xxhash64(part), left)")).select(*names)
        fitted = spread(merging, [key, "part"]).groupBy(key, "part").applyInArrow(
            lambda group, rows: _fit(rows, group[1].as_py(), kernel, C, names), state.schema)
        state = pin(dealt.where("left is null").select(*names).unionAll(fitted))


def decide(rows: DataFrame, models: DataFrame, key: str, kernel: svm.Kernel, block_rows: int = 8192) -> DataFrame:
    """Adds `decision` (null for a constant model) and `prediction` to rows (key, id, features, ...).

    A key's rows are spread over blocks, each of which gets its model.
    """
    names = rows.columns
    schema = T.StructType([*rows.schema.fields, T.StructField("decision", T.DoubleType()), T.StructField("prediction", T.BooleanType())])
    sizes = pin(rows.groupBy(key).agg(F.ceil(F.count("*") / block_rows).alias("blocks")))
    placed = rows.join(sizes, key).withColumn("block", F.expr("pmod(xxhash64(id), blocks)"))
    copied = models.join(sizes, key).withColumn("block", F.explode(F.expr("sequence(0L, blocks - 1)")))

    def apply(own: pa.Table, model: pa.Table) -> pa.Table:
        own = own.select(names)
        if not own.num_rows or not model.num_rows:
            return pa.table({**{n: own[n].slice(0, 0) for n in names}, "decision": pa.array([], pa.float64()), "prediction": pa.array([], pa.bool_())})
        fitted, x = _model(kernel, model), arrow_matrix(own["features"], own.num_rows)
        decision = fitted.decision(x)
        return own.append_column("decision", pa.array(decision, mask=np.isnan(decision))).append_column("prediction", pa.array(fitted.predict(x)))

    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    return placed.repartition(n, key, "block").groupBy(key, "block").cogroup(copied.repartition(n, key, "block").groupBy(key, "block")).applyInArrow(
        lambda own, model: apply(own, model), schema)


def fit_merged(rows: DataFrame, key: str, kernel: svm.Kernel, C: float, part_rows: int = PART_ROWS, expand=None, scan=None) -> DataFrame:
    """The soft-margin optimum of every key over all its rows, as a table of support vectors.

    `rows` has the key, a whole-number `id` that is unique within it, `features` and a Boolean `label`.
    Returns the key, `part`, `id`, `features`, `label`, `coef` (y·alpha) and `intercept`. A key with one
    label only has a single row without a coefficient.

    A row can belong to several keys without being copied for each: `expand` then turns an Arrow table of
    `rows` into rows with the key, in the task that reads them, and `scan(models)` returns the rows of all
    keys that lie inside the margin of their model by over `TOLERANCE`, with the same columns.
    """
    fields = rows.schema[key].dataType.simpleString() if key in rows.columns else "int"
    # Support vectors keep the type of the rows, as doubles would take twice the memory of floats.
    kind = rows.schema["features"].dataType.simpleString()
    schema = T.StructType.fromDDL(f"`{key}` {fields}, " + ", ".join(MODEL_FIELDS).format(kind=kind))
    first = pin(rows.mapInArrow(_fit_parts(kernel, C, schema.names, key, part_rows, expand or (lambda table: table)), schema))
    whole = pin(first.groupBy(key).agg(F.countDistinct("part").alias("parts")).where("parts = 1").select(key))
    models = _merge(first, key, kernel, C, part_rows)

    def inside(current: DataFrame) -> DataFrame:
        merged = rows.join(whole, key, "left_anti")
        margin = F.col("decision") * F.when(F.col("label"), 1).otherwise(-1)
        scored = decide(merged, current.join(whole, key, "left_anti"), key, kernel)
        return scored.where((margin < 1 - TOLERANCE) | (F.col("decision").isNull() & (F.col("prediction") != F.col("label")))).select(key, "id", "features", "label")

    while True:
        missed = (scan or inside)(models).join(models.select(key, "id"), [key, "id"], "left_anti")
        missed = pin(missed.select(key, F.lit(-1).cast("long").alias("part"), "id", "features", "label",
                                   F.lit(0.0).alias("coef"), F.lit(0.0).alias("intercept")))
        if missed.isEmpty():
            return models
        # Only keys with missed rows have two parts now and are fitted again.
        models = _merge(models.withColumn("part", F.lit(0).cast("long")).unionAll(missed), key, kernel, C, part_rows)


def linear_weights(models: DataFrame, key: str) -> DataFrame:
    """Linear models as one row per key: `weights` and `intercept`."""
    def add(rows: pa.Table) -> pa.Table:
        weights = rows["coef"].to_numpy(zero_copy_only=False).astype(float) @ arrow_matrix(rows["features"], rows.num_rows)
        return pa.table({key: rows[key].slice(0, 1), "weights": pa.array([weights], pa.list_(pa.float64())), "intercept": rows["intercept"].slice(0, 1)})

    form = T.StructType([models.schema[key], *T.StructType.fromDDL("weights array<double>, intercept double").fields])
    return models.groupBy(key).applyInArrow(lambda rows: add(rows), form)


class PairwiseClassifier:
    """A linear classifier for every pair of classes; each votes, and ties go to the lower class."""

    def __init__(self, classes: list[int]):
        self.classes = np.array(classes)
        self.pairs = np.array([(i, j) for i in range(len(classes)) for j in range(i)], np.int64).reshape(-1, 2)[:, ::-1]
        self.weights, self.intercepts = np.zeros((len(self.pairs), 0)), np.zeros(len(self.pairs))

    def read(self, models: DataFrame) -> None:
        """Takes over fitted models: one vector per pair, however many rows they were fitted on."""
        found = sorted(linear_weights(models, "pair").collect())
        self.weights, self.intercepts = np.array([r["weights"] for r in found]), np.array([r["intercept"] for r in found], float)

    def decisions(self, x: np.ndarray) -> np.ndarray:
        return x @ self.weights.T + self.intercepts

    def predict(self, x: np.ndarray) -> np.ndarray:
        if len(self.classes) == 1:
            return np.full(len(x), self.classes[0])
        votes = np.zeros((len(x), len(self.classes)), np.int64)
        for (low, high), decision in zip(self.pairs, self.decisions(x).T):
            votes[:, low] += decision > 0
            votes[:, high] += decision <= 0
        return self.classes[votes.argmax(1)]


def fit_pairwise(rows: DataFrame, C: float, part_rows: int = PART_ROWS) -> PairwiseClassifier | None:
    """Fits a linear classifier for each pair of the classes in `rows` (id, features, label), or None without rows.

    Every row serves all pairs of its class where it is read; only support vectors are shuffled.
    """
    classes = sorted(r[0] for r in rows.select("label").distinct().collect())  # a row per class
    if not classes:
        return None
    model = PairwiseClassifier(classes)
    if len(classes) == 1:
        return model

    def own_pairs(labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and pair for every pair that a row belongs to."""
        return np.nonzero((np.searchsorted(model.classes, labels)[:, None, None] == model.pairs).any(2))

    def rows_of(table: pa.Table, row: np.ndarray, pair: np.ndarray) -> pa.Table:
        is_low = model.classes[model.pairs[pair, 0]] == table["label"].to_numpy()[row]
        taken = table.take(pa.array(row))
        return pa.table({"pair": pa.array(pair.astype(np.int32)), "id": taken["id"], "features": taken["features"], "label": pa.array(is_low)})

    def expand(table: pa.Table) -> pa.Table:
        return rows_of(table, *own_pairs(table["label"].to_numpy()))

    def scan(models: DataFrame) -> DataFrame:
        model.read(models)

        def missed(batches):
            for batch in batches:
                table = pa.Table.from_batches([batch])
                if table.num_rows:
                    labels = table["label"].to_numpy()
                    row, pair = own_pairs(labels)
                    side = np.where(model.classes[model.pairs[pair, 0]] == labels[row], 1, -1)
                    inside = model.decisions(arrow_matrix(table["features"], len(labels)))[row, pair] * side < 1 - TOLERANCE
                    yield from rows_of(table, row[inside], pair[inside]).combine_chunks().to_batches()
        kind = rows.schema["features"].dataType.simpleString()
        return rows.mapInArrow(missed, f"pair int, id long, features {kind}, label boolean")

    model.read(fit_merged(rows, "pair", svm.Kernel("linear"), C, part_rows, expand, scan))
    return model
