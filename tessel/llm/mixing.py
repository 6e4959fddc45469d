"""Mixes sources to target weights through a tree of domains, languages and sources.

A token budget flows from the root to the leaves by weight. A branch can give at most its tokens
times the number of epochs allowed; what it lacks goes to its siblings first, and only when all of
them are full does it reach the next branch up. Each leaf then supplies whole epochs and the prefix
of one more, in an order that the seed fixes anew for every epoch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessel.llm.tables import pin

#: Steps into which an epoch's order is cut: only rows of one step per leaf have to be sorted.
STEPS = 4096
#: Up to so many leaves their table is sent to all tasks.
MAX_BROADCAST = 1_000_000


def share_out(children: DataFrame, parents: list[str]) -> DataFrame:
    """Adds `given`: each parent's `budget` shared among its children by `weight`, up to `room`.

    Children that fill up first are found in the order of room per weight: what they can't take is
    spread over the rest in proportion. The table has one row per branch, not per document.
    """
    by = Window.partitionBy(*parents) if parents else Window.partitionBy(F.lit(1))
    tightest = by.orderBy(F.col("room") / F.col("weight"), "branch")
    before = tightest.rowsBetween(Window.unboundedPreceding, -1)
    level = (F.col("budget") - F.coalesce(F.sum("room").over(before), F.lit(0.0))) / (
        F.sum("weight").over(by) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    full = F.col("room") <= F.col("level") * F.col("weight")
    return (
        children.withColumn("level", level).withColumn("open_level", F.max(F.when(~full, F.col("level"))).over(by))
        .withColumn("given", F.when(full, F.col("room")).otherwise(F.least("room", F.col("open_level") * F.col("weight"))))
        .drop("level", "open_level", "budget")
    )


def budgets(leaves: DataFrame, levels: list[str], total: float, max_epochs: float, weight: Column | None = None) -> DataFrame:
    """`given` tokens for every leaf; `leaves` has the level columns and `tokens`.

    `weight` is the target weight of a branch among its siblings, from its own `tokens`; by default
    all siblings weigh the same.
    """
    weight = F.lit(1.0) if weight is None else weight
    above = None
    for depth in range(1, len(levels) + 1):
        names = levels[:depth]
        branch = leaves.groupBy(*names).agg(F.sum("tokens").cast("double").alias("tokens"))
        branch = branch.withColumn("weight", weight).withColumn("room", F.col("tokens") * max_epochs).withColumn("branch", F.col(names[-1]))
        if above is None:
            branch = branch.withColumn("budget", F.least(F.lit(float(total)), F.sum("room").over(Window.partitionBy(F.lit(1)))))
        else:
            branch = branch.join(above.select(*names[:-1], F.col("given").alias("budget")), names[:-1])
        above = share_out(branch, names[:-1]).drop("branch", "weight", "room")
    return above


def mix(docs: DataFrame, levels: list[str], tokens: Column, share: float = 1.0, max_epochs: int = 4, weight: Column | None = None,
        seed: int = 0, id_column: str = "doc_id") -> DataFrame:
    """Selects rows so that the leaves of the tree meet their budgets; adds `epoch`, from 0.

    `levels` names the columns from the root down, `share` the budget as a part of all tokens. A leaf
    that gets b tokens and has t returns all its rows b div t times and then the first rows of the
    next epoch until the rest is reached, so it exceeds its budget by less than one row. The order
    depends on the seed, the epoch and the row's id alone. A null level value is a branch of its own;
    rows with no tokens are never selected; repeated rows stand or fall together. An input column
    named `epoch` is replaced.
    """
    docs = docs.drop("epoch")
    names = docs.columns
    rank = lambda epoch: F.xxhash64(F.lit(seed), epoch, "id")
    keys = [f"level_{i}" for i in range(len(levels))]
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), tokens.cast("long").alias("tokens"), F.col(f"`{id_column}`").alias("id"),
                        *[F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("\0")).alias(key) for key, c in zip(keys, levels)]).where("tokens > 0")
    # All sums and the sort work on these narrow rows.
    counted = pin(keyed.select(*keys, "id", "tokens"))
    leaves = pin(counted.groupBy(*keys).agg(F.sum("tokens").alias("tokens")))
    n_leaves, total = leaves.agg(F.count("*"), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    small = F.broadcast if n_leaves <= MAX_BROADCAST else lambda table: table
    plan = budgets(leaves, keys, share * total, max_epochs, weight).select(
        *keys, F.floor(F.col("given") / F.col("tokens") + 1e-9).cast("int").alias("whole"),
        (F.col("given") - F.floor(F.col("given") / F.col("tokens") + 1e-9) * F.col("tokens")).alias("rest"))
    plan = pin(plan.withColumn("rest", F.greatest("rest", F.lit(0.0))))
    placed = counted.join(small(plan), keys).withColumn("rank", rank(F.col("whole"))).withColumn("step", F.pmod("rank", F.lit(STEPS)).cast("int"))
    # Tokens per step of the last epoch show in which step each leaf's prefix ends.
    filled = placed.groupBy(*keys, "step").agg(F.sum("tokens").alias("step_tokens"))
    upto = Window.partitionBy(*keys).orderBy("step")
    filled = filled.select(*keys, "step", (F.sum("step_tokens").over(upto) - F.col("step_tokens")).alias("before"), "step_tokens")
    last = pin(filled.join(small(plan), keys).where("before < rest and before + step_tokens >= rest").select(*keys, F.col("step").alias("last_step"), (F.col("rest") - F.col("before")).alias("left")))
    in_order = Window.partitionBy(*keys).orderBy("rank", "id").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    edge = placed.join(small(last), keys).where("step = last_step").withColumn("upto", F.sum("tokens").over(in_order)).where("upto - tokens < left")
    # The place of the last row that each leaf still takes, so that rows are chosen where they are read.
    ends = edge.groupBy(*keys).agg(F.max(F.struct("step", "rank", "id")).alias("end"))
    plan = pin(plan.join(ends, keys, "left").select(*keys, "whole", "end"))
    here = F.struct(F.pmod(rank(F.col("whole")), F.lit(STEPS)).cast("int").alias("step"), rank(F.col("whole")).alias("rank"), "id")
    epochs = F.col("whole") + F.coalesce(here <= F.col("end"), F.lit(False)).cast("int")
    taken = keyed.join(small(plan), keys).select("row", epochs.alias("epochs")).where("epochs > 0")
    return taken.select("row", F.explode(F.expr("sequence(0, epochs - 1)")).alias("epoch")).select(*[F.col("row")[c].alias(c) for c in names], "epoch")
