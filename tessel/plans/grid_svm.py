"""Kernel-classifier test-then-train evaluation of the feeds.

Sliding window: the model of batch b depends only on the W rows before it, so every batch of
every feed is fitted at once, one (feed, batch) group of W + B rows per task.
Incremental: each model carries support vectors from the one before, so the batches of a feed
run in order inside one task, while feeds run in parallel.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import svm
from ..operators.knn import arrow_matrix
from ..operators.rows import spread
from ..operators.sequential import incremental_svm
from . import grid

KERNEL = svm.Kernel("rbf", gamma=2.0)
C = 1.0

SLIDING_SCHEMA = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("n", T.LongType()),
    T.StructField("n_correct", T.LongType()),
])


def _score_window(kernel: svm.Kernel, cost: float):
    def fit_and_score(batch: pa.Table, memory: pa.Table) -> pa.Table:
        if batch.num_rows == 0 or memory.num_rows == 0:
            return SLIDING_SCHEMA_ARROW.empty_table()
        xm = arrow_matrix(memory.column("features"), memory.num_rows)
        ym = np.asarray(memory.column("label").to_numpy(zero_copy_only=False), dtype=bool)
        model = svm.fit(xm, ym, kernel, cost, quick=True)
        xb = arrow_matrix(batch.column("features"), batch.num_rows)
        yb = np.asarray(batch.column("label").to_numpy(zero_copy_only=False), dtype=bool)
        correct = int((model.predict(xb) == yb).sum())
        return pa.table(
            {"feed_id": [batch.column("feed_id")[0].as_py()], "batch_id": [batch.column("batch_id")[0].as_py()],
             "n": [batch.num_rows], "n_correct": [correct]},
            schema=SLIDING_SCHEMA_ARROW,
        )

    return fit_and_score


def _arrow(schema: T.StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


SLIDING_SCHEMA_ARROW = _arrow(SLIDING_SCHEMA)


def prequential_svm_of(stream: DataFrame, window: int = grid.WINDOW, batch: int = grid.BATCH,
                       kernel: svm.Kernel = KERNEL, cost: float = C) -> DataFrame:
    cols = [F.col(c).alias(c) for c in ("feed_id", "batch_id", "features", "label")]
    batched = grid.split(stream, window, batch).where(F.col("batch_id").isNotNull()).select(*cols)
    memory = grid.memory_rows(stream, window, batch).select(*cols)
    keys = ["feed_id", "batch_id"]
    scored = spread(batched, keys).groupBy(*keys).cogroup(spread(memory, keys).groupBy(*keys)).applyInArrow(_score_window(kernel, cost), SLIDING_SCHEMA)
    return scored.withColumn("accuracy", F.col("n_correct") / F.col("n"))


def prequential_svm(spark, base, window: int = grid.WINDOW, batch: int = grid.BATCH) -> DataFrame:
    """Per feed and batch: accuracy of an RBF C-SVM fitted on the batch's sliding memory."""
    stream, _ = grid.encoded_stream(spark, base)
    return prequential_svm_of(stream, window, batch)


def isvm_input(stream: DataFrame, batch: int) -> DataFrame:
    """Warm-up is the first B rows; batch b then covers seq in [B + b·B, B + (b+1)·B)."""
    s = F.col("seq")
    return stream.withColumn("batch_id", F.when(s >= batch, F.floor((s - batch) / batch)).cast("long"))


def prequential_isvm(spark, base, window: int = grid.WINDOW, batch: int = grid.BATCH) -> DataFrame:
    """Per feed and batch: n, n_correct, accuracy and support vectors kept after the refit."""
    stream, _ = grid.encoded_stream(spark, base)
    stats = incremental_svm(isvm_input(stream, batch), "feed_id", KERNEL, C, window, output="stats")
    return stats.withColumn("accuracy", F.col("n_correct") / F.col("n")).select(
        "feed_id", "batch_id", "n", "n_correct", "accuracy", "n_support"
    )


def isvm_support_vectors(spark, base, window: int = grid.WINDOW, batch: int = grid.BATCH) -> DataFrame:
    """Per feed and batch: the support vectors that survive age expiry, with their ages."""
    stream, _ = grid.encoded_stream(spark, base)
    return incremental_svm(isvm_input(stream, batch), "feed_id", KERNEL, C, window, output="survivors")
