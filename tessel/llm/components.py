"""Connected components of an edge table of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessel.llm.tables import pin


def _least(edges: DataFrame) -> DataFrame:
    """For every node its least neighbour, or itself if that is less."""
    return edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))


def components(edges: DataFrame) -> DataFrame:
    """Columns `node`, `root`: the least node of each connected component.

    `edges` has two comparable columns `u` and `v`. Nodes without an edge to another node are
    not returned. Large-star and small-star steps alternate (Kiveris et al., 2014): each hangs
    neighbours on the least node in sight, so no step holds a neighbourhood in one place; a hub
    is reduced map-side to its minimum and reached again by a join that can split it.
    """
    edges = pin(edges.select("u", "v").where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(_least(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        least = _least(large)
        edges = pin(
            large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionAll(least.select("u", F.col("m").alias("v"))).where("u != v").distinct()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
