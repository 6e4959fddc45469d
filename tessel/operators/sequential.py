"""Order-dependent folds over the batches of each key: the incremental kernel classifier.

Each step depends on the model left by the previous one, so batches of one key cannot run in
parallel. Keys can: rows are hash-partitioned by key and sorted by position, and one Arrow
iterator walks each partition, holding only the current key's support vectors (at most
W + B rows, or all that were found if none expire) and the batch being read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from . import svm
from .knn import arrow_matrix

WARMUP = -1  # batch id of the warm-up rows


def runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[tuple, pa.Table]]:
    """Consecutive runs of equal ``keys`` in a sorted stream of record batches."""
    pending: list[pa.Table] = []
    current = None
    for rb in batches:
        if rb.num_rows == 0:
            continue
        tbl = pa.Table.from_batches([rb])
        cols = [tbl.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(tbl.num_rows, dtype=bool)
        for a in cols:
            change[1:] |= a[1:] != a[:-1]
        starts = [0, *np.flatnonzero(change).tolist(), tbl.num_rows]
        for s, e in zip(starts[:-1], starts[1:]):
            if s == e:
                continue
            key = tuple(a[s].item() if hasattr(a[s], "item") else a[s] for a in cols)
            if key != current and pending:
                yield current, pa.concat_tables(pending)
                pending = []
            current = key
            pending.append(tbl.slice(s, e - s))
    if pending:
        yield current, pa.concat_tables(pending)


ISVM_STATS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("n_correct", T.LongType()),
    T.StructField("n_support", T.LongType()),
    T.StructField("survivors", T.ArrayType(T.LongType())),
])
ISVM_SURVIVORS = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("seq", T.LongType()),
    T.StructField("age", T.LongType()),
])
ISVM_MODEL = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("dual_coef", T.DoubleType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("origin", T.StringType()),
])


def incremental_svm(
    df: DataFrame,
    key: str,
    kernel: svm.Kernel,
    C: float,
    window: int | None,
    output: str = "stats",
) -> DataFrame:
    """Test-then-train incremental SVM per ``key`` over rows tagged with ``batch_id``.

    ``df`` needs key, batch_id (``WARMUP`` for warm-up rows), seq, line_no, features, label.
    The warm-up rows train the first model. Then each batch is scored, support vectors older
    than ``window`` are dropped (age = batch end − seq, so the newest row has age 1), and the
    model is refitted on the survivors plus the batch. Support vectors that drop out never
    return. ``window=None`` keeps every support vector.

    ``output``: 'stats' (per batch n, n_correct, n_support and the positions of the support vectors
    kept after expiry), 'survivors' (support vectors kept
    after expiry, with ages) or 'model' (the support vectors of each key's last model, each
    'carried' from the step before or 'new' in the last batch).
    """
    key_field = df.schema[key]
    base = {"stats": ISVM_STATS, "survivors": ISVM_SURVIVORS, "model": ISVM_MODEL}[output]
    schema = T.StructType([key_field, *base.fields])
    cols = [key, "batch_id", "seq", "line_no", "features", "label"]
    src = (
        df.select(F.col(key), F.coalesce(F.col("batch_id"), F.lit(WARMUP)).cast("long").alias("batch_id"), F.col("seq").cast("long"),
                  F.col("line_no").cast("long"), F.col("features").cast("array<double>"), F.col("label"))
        .repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4, key)
        .sortWithinPartitions(key, "seq")
    )

    def walk(batches):
        cur_key = None
        model = None
        sv_x = sv_y = sv_seq = sv_line = sv_carried = None
        out_rows: list[tuple] = []
        last_batch = None
        for (k, b), tbl in runs(batches, [key, "batch_id"]):
            if k != cur_key:
                if output == "model" and cur_key is not None and model is not None:
                    yield _model_rows(cur_key, last_batch, model, sv_line, sv_carried, schema)
                cur_key, model, last_batch = k, None, None
                sv_x = None
            n = tbl.num_rows
            x = arrow_matrix(tbl.column("features"), n)
            y = np.asarray(tbl.column("label").to_numpy(zero_copy_only=False), dtype=bool)
            seq = np.asarray(tbl.column("seq").to_numpy(), dtype=np.int64)
            line = np.asarray(tbl.column("line_no").to_numpy(), dtype=np.int64)
            if model is None:
                if b != WARMUP:
                    continue  # a key without warm-up rows gets no model
                model = svm.fit(x, y, kernel, C)
                sup = model.support if model.constant is None else np.zeros(0, dtype=np.int64)
                sv_x, sv_y, sv_seq, sv_line = x[sup], y[sup], seq[sup], line[sup]
                sv_carried = np.zeros(len(sup), dtype=bool)
                last_batch = b
                continue
            pred = model.predict(x)
            batch_end = int(seq.max()) + 1
            age = batch_end - sv_seq
            keep = np.ones(len(sv_seq), dtype=bool) if window is None else age <= window
            sv_x, sv_y, sv_seq, sv_line, age = sv_x[keep], sv_y[keep], sv_seq[keep], sv_line[keep], age[keep]
            if output == "survivors":
                out_rows.extend((k, b, int(l), int(s), int(a)) for l, s, a in zip(sv_line, sv_seq, age))
            survivors = sv_seq
            ax = np.concatenate([sv_x, x]) if len(sv_x) else x
            ay = np.concatenate([sv_y, y])
            aseq = np.concatenate([sv_seq, seq])
            aline = np.concatenate([sv_line, line])
            model = svm.fit(ax, ay, kernel, C, earlier=model if window is None else None)
            sup = model.support if model.constant is None else np.zeros(0, dtype=np.int64)
            sv_carried = sup < len(sv_x)
            sv_x, sv_y, sv_seq, sv_line = ax[sup], ay[sup], aseq[sup], aline[sup]
            last_batch = b
            if output == "stats":
                out_rows.append((k, b, n, int((pred == y).sum()), len(sup), survivors.tolist()))
            if len(out_rows) >= 4096:
                yield _batch(out_rows, schema)
                out_rows = []
        if output == "model" and cur_key is not None and model is not None:
            yield _model_rows(cur_key, last_batch, model, sv_line, sv_carried, schema)
        if out_rows:
            yield _batch(out_rows, schema)

    return src.mapInArrow(walk, schema)


def _batch(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    fields = to_arrow_schema(schema)
    return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(zip(*rows), fields)], schema=fields)


def _model_rows(key, batch, model: svm.SvmModel, lines, carried, schema) -> pa.RecordBatch:
    n = len(model.coef)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([key] * n),
            pa.array([batch] * n, pa.int64()),
            pa.array(np.asarray(lines[:n], dtype=np.int64)),
            pa.array(model.coef.astype(np.float64)),
            pa.array([float(model.b)] * n, pa.float64()),
            pa.array(np.where(carried[:n], "carried", "new").tolist(), pa.string()),
        ],
        names=schema.names,
    )
