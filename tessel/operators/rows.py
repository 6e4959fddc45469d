"""Row order, numbering and batching.

Row position drives selection, batching and age throughout the library, so numbering must be
exact, dense and safe when one group holds a large share of all rows. ``with_seq`` never
sends a group to a single task: it range-partitions on the order key, numbers rows inside each
partition, and adds the counts of earlier partitions for the few groups that span a
partition boundary (at most two per partition, so that offset table is bounded by the
partition count and always safe to broadcast).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_PART = "__part"
_LOCAL = "__local"


def _partition_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, keys: Sequence[str], factor: int = 4) -> DataFrame:
    """Hash-partition on ``keys`` into a fixed, generous number of partitions.

    Used before CPU-heavy Arrow stages over small groups: adaptive execution would otherwise
    merge the small shuffle partitions into a few tasks and run the groups one after another.
    A later grouping on the same keys reuses this partitioning without another shuffle.
    """
    return df.repartition(_partition_count(df) * factor, *[F.col(k) for k in keys])


def _local_numbering(by: Sequence[str], schema: T.StructType):
    """mapInArrow body: 0-based index of each row within its run of equal ``by`` values.

    Input is one range partition sorted by (by, order); runs continue across Arrow batches.
    """
    by = list(by)

    def number(batches):
        carry = 0
        prev_key = None
        for rb in batches:
            n = rb.num_rows
            if n == 0:
                continue
            cols = [rb.column(c).to_numpy(zero_copy_only=False) for c in by]
            change = np.zeros(n, dtype=bool)
            for a in cols:
                change[1:] |= a[1:] != a[:-1]
            first_key = tuple(a[0] for a in cols)
            change[0] = prev_key is None or first_key != prev_key
            pos = np.arange(n, dtype=np.int64)
            last_start = np.maximum.accumulate(np.where(change, pos, -1))
            local = np.where(last_start < 0, carry + pos, pos - last_start)
            carry = int(local[-1]) + 1
            prev_key = tuple(a[-1] for a in cols)
            yield pa.RecordBatch.from_arrays(
                list(rb.columns) + [pa.array(local, pa.int64())], schema=schema
            )

    return number


def with_seq(df: DataFrame, by: Sequence[str], order: Sequence[str], name: str = "seq") -> DataFrame:
    """Add ``name``: the dense 0-based position of each row within its ``by`` group.

    ``by + order`` must be unique. The result is range-partitioned on ``by + order`` and sorted
    within partitions, which later per-group scans can reuse.
    """
    by, order = list(by), list(order)
    keys = by + order
    n = _partition_count(df)
    ranged = (
        df.repartitionByRange(n, *[F.col(k) for k in keys])
        .sortWithinPartitions(*keys)
        .withColumn(_PART, F.spark_partition_id())
    )
    arrow_schema = pa.schema(
        [pa.field(f.name, _arrow_type(f.dataType)) for f in ranged.schema.fields]
        + [pa.field(_LOCAL, pa.int64(), False)]
    )
    out_schema = T.StructType(ranged.schema.fields + [T.StructField(_LOCAL, T.LongType(), False)])
    # Range bounds come from sampling, so the numbering and the per-partition counts must read
    # one materialised copy; it is written to the shared checkpoint folder.
    numbered = pin(ranged.mapInArrow(_local_numbering(by, arrow_schema), out_schema))

    # Per (group, partition) counts; only groups present in more than one partition need an
    # offset, and there are at most two such rows per partition.
    stats = numbered.groupBy(*by, _PART).agg(F.count(F.lit(1)).alias("__cnt"))
    if by:
        spanning = stats.groupBy(*by).agg(F.count(F.lit(1)).alias("__np")).where("__np > 1").drop("__np")
        stats = stats.join(spanning, by, "left_semi")
        w = Window.partitionBy(*by).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    else:
        w = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("__off", F.coalesce(F.sum("__cnt").over(w), F.lit(0))).drop("__cnt")
    out = numbered.join(F.broadcast(offsets), by + [_PART], "left")
    return out.withColumn(name, F.coalesce(F.col("__off"), F.lit(0)) + F.col(_LOCAL)).drop(
        _PART, _LOCAL, "__off"
    )


def pin(df: DataFrame) -> DataFrame:
    """Computes a table once, writes it to the checkpoint folder and cuts its lineage."""
    from ..session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _arrow_type(dt: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(dt)


def assign_batches(df: DataFrame, batch_size: int, seq: str = "seq", offset: int = 0, name: str = "batch_id") -> DataFrame:
    """Tumbling batches of ``batch_size`` rows over ``seq``; rows with seq < offset get null."""
    if batch_size <= 0:
        raise ValueError("batch_size must be positive")
    s = F.col(seq)
    return df.withColumn(
        name, F.when(s >= offset, F.floor((s - F.lit(offset)) / F.lit(batch_size)).cast("long"))
    )


def batch_counts(df: DataFrame, by: Sequence[str], batch: str = "batch_id") -> DataFrame:
    """Row count of every batch of every group; rows outside any batch are not counted."""
    return df.where(F.col(batch).isNotNull()).groupBy(*by, batch).agg(F.count(F.lit(1)).alias("n"))


def select_positions(df: DataFrame, positions: Sequence[int], seq: str = "seq") -> DataFrame:
    """Rows by an ordered list of positions, which sets output order and may repeat rows.

    Adds ``out_pos`` (index in the list) and ``position``. Positions must be dense from 0; one out of
    range is an error. The list is a parameter, so it is joined as a small broadcast table.
    """
    wanted = [int(p) for p in positions]
    if wanted:
        n = df.agg(F.coalesce(F.max(seq), F.lit(-1))).first()[0] + 1
        if outside := [p for p in wanted if not 0 <= p < n]:
            raise ValueError(f"position out of range: {outside[0]}")
    picks = df.sparkSession.createDataFrame(list(enumerate(wanted)), "out_pos long, position long")
    return df.join(F.broadcast(picks), F.col(seq) == F.col("position"))


def concat_ordered(first: DataFrame, second: DataFrame, order: Sequence[str], name: str = "seq") -> DataFrame:
    """Ordered concatenation that keeps duplicates: ``first`` rows by ``order``, then ``second``'s."""
    tagged = first.withColumn("__part_of", F.lit(0)).unionByName(second.withColumn("__part_of", F.lit(1)))
    return with_seq(tagged, [], ["__part_of", *order], name).drop("__part_of")
