"""Regular-grid detection and cyclical (sine/cosine) feature encoding.

The fit works on the distinct values of each group (a file's column, or a whole table's
column). Consecutive distinct values are paired through ``with_seq`` and an equi-join on
``seq + 1``, so even a column with a huge number of distinct values never lands in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .rows import with_seq

GRID_TOLERANCE = 1e-3  # a gap counts as a whole multiple of the step when this close (strictly)


def discrete_steps(values: DataFrame, by: Sequence[str], value: str) -> tuple[DataFrame, DataFrame]:
    """Step of the grid the values of each group lie on, 0 if none.

    Returns ``(ranked, steps)``: ``ranked`` has one row per distinct value with its 0-based
    rank ``seq``; ``steps`` has one row per group with ``n_distinct``, ``v_min``, ``v_max`` and
    ``step``. A group with one distinct value has step 0.
    """
    by = list(by)
    single = not by
    if single:
        # The whole column is one group; per-group tables then have one row and are broadcast.
        values = values.withColumn("__g", F.lit(0))
        by = ["__g"]
    distinct = values.select(*by, F.col(value).cast("double").alias(value)).where(F.col(value).isNotNull()).distinct()
    ranked = with_seq(distinct, by, [value], "seq")
    nxt = ranked.select(*by, (F.col("seq") - 1).alias("seq"), F.col(value).alias("__next"))
    gaps = ranked.join(nxt, by + ["seq"]).select(*by, (F.col("__next") - F.col(value)).alias("__gap"))
    bounds = ranked.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_distinct"), F.min(value).alias("v_min"), F.max(value).alias("v_max")
    )
    min_gap = gaps.groupBy(*by).agg(F.min("__gap").alias("__min_gap"))
    if single:
        min_gap = F.broadcast(min_gap)
    ratio = F.col("__gap") / F.col("__min_gap")
    regular = (
        gaps.join(min_gap, by)
        .groupBy(*by)
        .agg(F.min("__min_gap").alias("__min_gap"), F.bool_and(F.abs(ratio - F.round(ratio)) < GRID_TOLERANCE).alias("__ok"))
    )
    steps = bounds.join(F.broadcast(regular) if single else regular, by, "left").select(
        *by,
        "n_distinct",
        "v_min",
        "v_max",
        F.when(F.col("__ok") & (F.col("n_distinct") > 1), F.col("__min_gap")).otherwise(F.lit(0.0)).alias("step"),
    )
    return ranked, steps


def fit_cyclical(values: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """Fit the cyclical encoding of ``value`` per group: one row per distinct value.

    On a regular grid (step > 0) the angle is ``2π·rank/n`` over the n distinct values, so the
    values are spaced evenly by rank. Otherwise it is ``2π(x − min)/(max − min)``, or 0 for a
    constant column. Columns: by…, value, step, angle, sin, cos.
    """
    by = list(by)
    ranked, steps = discrete_steps(values, by, value)
    single = not by
    if single:
        by = ["__g"]
        steps = F.broadcast(steps)
    two_pi = F.lit(2 * math.pi)
    x = F.col(value)
    angle = (
        F.when(F.col("step") > 0, two_pi * F.col("seq") / F.col("n_distinct"))
        .when(F.col("v_max") > F.col("v_min"), two_pi * (x - F.col("v_min")) / (F.col("v_max") - F.col("v_min")))
        .otherwise(F.lit(0.0))
    )
    out = (
        ranked.join(steps, by)
        .select(*by, x, "step", angle.alias("angle"))
        .withColumn("sin", F.sin("angle"))
        .withColumn("cos", F.cos("angle"))
    )
    return out.drop("__g") if single else out
