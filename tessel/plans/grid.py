"""Jobs over the electricity-market feeds: loading, splitting and test-then-train evaluation.

Every feed is an ordered labelled stream. The first W rows warm up the memory; later rows form
tumbling batches of B rows. Each batch is scored against the W rows right before it (the
sliding memory), and only then joins the memory. Because the memory of batch b is a fixed
range of positions, ``[b·B, b·B + W)``, every batch of every feed is evaluated in parallel:
each row is copied into the memories it belongs to (about W/B copies) and batches meet their
memories through an equi-join on ``(feed_id, batch_id)`` instead of a sequential replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.knn import knn_join, majority_vote
from ..operators.rows import assign_batches, batch_counts
from ..sources import grid as source
from .common import stored, table

WINDOW = 1000
BATCH = 500
K = 9


def encoded_stream(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    """(encoded stream with exchange, quarantine) from the raw feed tables."""
    stream, quarantine = source.load_stream(table(spark, base, "grid_ticks"), table(spark, base, "grid_labels"))
    # The stream is already materialised by the numbering step; nothing to pin again.
    return stream, quarantine


def stream_load(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """The encoded labelled stream, stored at ``path``: feed_id, line_no, seq, features, label."""
    stream, _ = encoded_stream(spark, base)
    return stored(stream.select("feed_id", "line_no", "seq", "features", "label"), "encoded-stream", path)


def quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Feed positions whose reading or label cannot enter the stream, with the first reason."""
    paired = source.pair(table(spark, base, "grid_ticks"), table(spark, base, "grid_labels"))
    return paired.where(F.col("reason").isNotNull()).select("feed_id", "line_no", "reason")


def day_encoder(spark: SparkSession, base: str) -> DataFrame:
    """Cyclical weekday encoding fitted over every reading: day, step, angle, sin, cos."""
    return source.fit_day_encoder(table(spark, base, "grid_ticks"))


def split(stream: DataFrame, window: int = WINDOW, batch: int = BATCH) -> DataFrame:
    """Warm-up rows (seq < W) get a null batch_id; later rows tumbling batches of B."""
    return assign_batches(stream, batch, "seq", offset=window)


def stream_split(spark: SparkSession, base: str, window: int = WINDOW, batch: int = BATCH) -> DataFrame:
    stream, _ = encoded_stream(spark, base)
    return split(stream, window, batch).select("feed_id", "line_no", "seq", "batch_id")


def batch_sizes(spark: SparkSession, base: str, window: int = WINDOW, batch: int = BATCH) -> DataFrame:
    stream, _ = encoded_stream(spark, base)
    return batch_counts(split(stream, window, batch), ["feed_id"])


def memory_rows(stream: DataFrame, window: int = WINDOW, batch: int = BATCH) -> DataFrame:
    """Every stream row tagged with each batch whose sliding memory holds it.

    Row s is in the memory of batch b when b·B <= s < b·B + W, i.e. for b from
    floor((s − W)/B) + 1 to floor(s/B), limited to the feed's batches.
    """
    sizes = stream.groupBy("feed_id").agg(F.count(F.lit(1)).alias("__n"))
    last = F.when(F.col("__n") > window, F.floor((F.col("__n") - 1 - window) / batch))
    feeds = sizes.select("feed_id", last.cast("long").alias("__last"))
    s = F.col("seq")
    lo = F.greatest(F.lit(0).cast("long"), F.floor((s - window) / batch).cast("long") + 1)
    hi = F.least(F.col("__last"), F.floor(s / batch).cast("long"))
    return (
        stream.join(F.broadcast(feeds), "feed_id")  # a row per feed
        .withColumn("batch_id", F.explode(F.when(F.col("__last").isNotNull() & (lo <= hi), F.sequence(lo, hi))))
        .drop("__last")
    )


def sliding_memory(spark: SparkSession, base: str, window: int = WINDOW, batch: int = BATCH) -> DataFrame:
    stream, _ = encoded_stream(spark, base)
    return memory_rows(stream, window, batch).select("feed_id", "batch_id", "line_no", "seq")


def knn_neighbours_of(stream: DataFrame, window: int, batch: int, k: int) -> DataFrame:
    """k nearest memory rows of every batched row, with the neighbour's label."""
    batched = split(stream, window, batch).where(F.col("batch_id").isNotNull())
    memory = memory_rows(stream, window, batch)
    return knn_join(
        batched.select("feed_id", "batch_id", "line_no", "features"),
        memory.select("feed_id", "batch_id", F.col("seq").alias("n_seq"), "features", F.col("line_no").alias("neighbour_line_no"), F.col("label").alias("n_label")),
        k,
        by=["feed_id", "batch_id"],
        query_id="line_no",
        cand_order="n_seq",
        payload=["neighbour_line_no", "n_label"],
        block_rows=None,  # a batch and its memory have B and W rows at most
    )


def knn_predictions_of(stream: DataFrame, window: int, batch: int, k: int) -> DataFrame:
    nb = knn_neighbours_of(stream, window, batch, k)
    votes = majority_vote(nb, ["feed_id", "batch_id", "line_no"], label="n_label")
    truth = split(stream, window, batch).where(F.col("batch_id").isNotNull()).select("feed_id", "line_no", "label")
    return votes.join(truth, ["feed_id", "line_no"]).select("feed_id", "line_no", "batch_id", "prediction", "label")


def accuracy_by(df: DataFrame, keys) -> DataFrame:
    """n, n_correct and accuracy of prediction against label per key."""
    return (
        df.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col("label")).alias("n_correct"))
        .withColumn("accuracy", F.col("n_correct") / F.col("n"))
    )


def prequential_knn_neighbours(spark, base, window=WINDOW, batch=BATCH, k=K) -> DataFrame:
    stream, _ = encoded_stream(spark, base)
    nb = knn_neighbours_of(stream, window, batch, k)
    return nb.select("feed_id", "line_no", F.col("rank").cast("int").alias("rank"), "neighbour_line_no", "distance")


def prequential_knn_predictions(spark, base, window=WINDOW, batch=BATCH, k=K) -> DataFrame:
    stream, _ = encoded_stream(spark, base)
    return knn_predictions_of(stream, window, batch, k)


def prequential_knn(spark, base, window=WINDOW, batch=BATCH, k=K) -> DataFrame:
    """Per feed and batch: n, n_correct, accuracy of kNN over the sliding memory."""
    stream, _ = encoded_stream(spark, base)
    return accuracy_by(knn_predictions_of(stream, window, batch, k), ["feed_id", "batch_id"])


def feed_knn_summary(spark, base, window=WINDOW, batch=BATCH, k=K) -> DataFrame:
    per_batch = prequential_knn(spark, base, window, batch, k)
    exchanges = table(spark, base, "grid_ticks").groupBy("feed_id").agg(F.min("exchange").alias("exchange"))
    return (
        per_batch.groupBy("feed_id")
        .agg(
            F.count(F.lit(1)).alias("batches"),
            F.sum("n").alias("n"),
            F.sum("n_correct").alias("n_correct"),
            F.avg("accuracy").alias("mean_batch_accuracy"),
        )
        .join(exchanges, "feed_id", "left")
        .select("feed_id", "exchange", "batches", "n", "n_correct", (F.col("n_correct") / F.col("n")).alias("accuracy"), "mean_batch_accuracy")
    )
