"""Shards of equal row counts along a Hilbert curve through several metadata columns.

Rows that are close in all chosen columns lie close on the curve. Each shard is one run of it, so it
spans a small range of every column, and a filter on any of them can skip most files by their
column statistics.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessel.llm.tables import pin

BITS = 4


def curve_index(cells: list[Column], bits: int = BITS) -> Column:
    """The position on the Hilbert curve of a grid cell with `bits` bits in every dimension.

    Follows Skilling's transform (2004): undo the rotations from the highest bit down, take the
    Gray code, and interleave the bits.
    """
    n = len(cells)
    steps = F.array(*[F.struct(F.lit(1 << b).alias("bit"), F.lit(i).alias("axis")) for b in range(bits - 1, 0, -1) for i in range(n)])

    def turn(x: Column, step: Column) -> Column:
        low, first, own = step["bit"] - 1, F.get(x, F.lit(0)), F.get(x, step["axis"])
        swap = first.bitwiseXOR(own).bitwiseAND(low)
        is_set = own.bitwiseAND(step["bit"]) != 0
        return F.transform(x, lambda v, i: F.when(is_set, F.when(i == 0, v.bitwiseXOR(low)).otherwise(v))
                           .when((i == 0) & (step["axis"] == 0), v)
                           .when((i == 0) | (i == step["axis"]), v.bitwiseXOR(swap)).otherwise(v))

    turned = F.aggregate(steps, F.array(*[c.cast("int") for c in cells]), turn)

    def interleave(x: Column) -> Column:
        gray = [F.get(x, F.lit(0))]
        for i in range(1, n):
            gray.append(gray[-1].bitwiseXOR(F.get(x, F.lit(i))))
        flip = F.lit(0)
        for b in range(bits - 1, 0, -1):
            flip = flip.bitwiseXOR(F.when(gray[-1].bitwiseAND(1 << b) != 0, (1 << b) - 1).otherwise(0))
        index = F.lit(0).cast("long")
        for b in range(bits - 1, -1, -1):
            for g in gray:
                index = index * 2 + F.shiftright(g.bitwiseXOR(flip), b).bitwiseAND(1)
        return index

    return F.transform(F.array(turned), interleave)[0]


def _in_order(rows: DataFrame, *keys: str) -> tuple[DataFrame, DataFrame]:
    """Rows sorted by `keys` over many partitions, with the partition as `part` and the place in it as `at`.

    No task sees all rows, and a frequent key is split as long as later keys tell its rows apart. The
    second table has the number of rows `n` of each partition.
    """
    placed = pin(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("placed", F.monotonically_increasing_id()))
    placed = placed.withColumn("part", F.shiftright("placed", 33)).withColumn("at", F.col("placed") - F.shiftleft("part", 33)).drop("placed")
    return placed, placed.groupBy("part").agg(F.count("*").alias("n"))


def _before(sizes: DataFrame) -> DataFrame:
    """For every partition what the ones before it hold; a row per partition, so it is safe to broadcast."""
    return F.broadcast(sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before")))


def text_quantiles(docs: DataFrame, name: str, steps: list[float]) -> list[str]:
    """The values of a string column at given shares of its rows, in the order of whole strings."""
    counts = docs.select(F.col(f"`{name}`").alias("value")).where("value is not null").groupBy("value").agg(F.count("*").alias("rows"))
    placed, _ = _in_order(counts, "value")
    upto = F.sum("rows").over(Window.partitionBy("part").orderBy("at"))
    placed = placed.withColumn("upto", upto).join(_before(placed.groupBy("part").agg(F.sum("rows").alias("n"))), "part")
    total = placed.agg(F.sum("rows")).first()[0]
    if not total:
        return []
    reached = F.col("before") + F.col("upto")
    # One row per step: the first value that reaches it.
    return list(placed.agg(*[F.min(F.when(reached >= step * total, F.col("value"))) for step in steps]).first())


def shard_by_curve(docs: DataFrame, dimensions: list[str], n_shards: int, ties: list[str]) -> DataFrame:
    """Adds `shard` and `slot` to rows, with shard sizes at most one apart.

    Each dimension, numbers or strings, is cut at its quantiles into 16 steps. Rows are ordered by their
    place on the curve and then by `ties`, which should tell rows apart, and cut into runs of equal
    length; slots count from 0 within a shard. A null counts as the lowest step. Repeated rows lie side
    by side; with fewer rows than shards some shards stay empty. Input columns named `shard` or `slot`
    are replaced. The rows pass through a sort: leave wide columns out and join them later.
    """
    docs = docs.drop("shard", "slot")
    steps = [i / 2**BITS for i in range(1, 2**BITS)]
    is_text = {name: isinstance(docs.schema[name].dataType, T.StringType) for name in dimensions}
    value = {name: F.col(f"`{name}`") if is_text[name] else F.col(f"`{name}`").cast("double") for name in dimensions}
    numbers = [name for name in dimensions if not is_text[name]]
    cuts = dict(zip(numbers, docs.agg(*[F.percentile_approx(value[name], steps, 1000) for name in numbers]).first())) if numbers else {}
    cuts |= {name: text_quantiles(docs, name, steps) for name in dimensions if is_text[name]}
    cells = []
    for name in dimensions:
        over = F.lit(0)
        # A frequent value holds several quantiles, and the step after it lies as many further on.
        for edge, times in Counter(cuts[name] or []).items():
            over = over + F.when(value[name] > edge, times).otherwise(0)
        cells.append(over)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    ordered, sizes = _in_order(docs.select(row, curve_index(cells).alias("curve"), *[F.col(f"`{t}`").alias(f"tie_{i}") for i, t in enumerate(ties)]),
                               "curve", *[f"tie_{i}" for i in range(len(ties))])
    total = ordered.count()
    ordered = ordered.join(_before(sizes), "part").withColumn("position", F.col("before") + F.col("at"))
    shard = F.expr(f"position * {n_shards} div {max(total, 1)}")
    first = F.expr(f"(shard * {total} + {n_shards - 1}) div {n_shards}")
    return ordered.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("position") - first).select(
        *[F.col("row")[c].alias(c) for c in docs.columns], "shard", "slot")
