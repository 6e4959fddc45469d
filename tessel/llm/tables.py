"""Intermediate tables shared by the operators of this package."""

from __future__ import annotations

import ctypes
import tempfile
import uuid

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _ensure_folder(spark: SparkSession) -> None:
    """Checks that checkpoints go to storage that every executor shares.

    Only a local session without the setting gets a temporary folder of its own.
    """
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    folder = context.getConf().get(CHECKPOINT_CONF)
    if not folder:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder that the whole cluster shares")
        folder = tempfile.mkdtemp(prefix="tessel-")
    context.setCheckpointDir(folder)


def pin(frame: DataFrame) -> DataFrame:
    """Computes a table once and cuts its lineage, safe against lost executors."""
    _ensure_folder(frame.sparkSession)
    return frame.checkpoint()


def new_table(spark: SparkSession) -> str:
    """An unused path for a table in the shared checkpoint folder."""
    _ensure_folder(spark)
    return f"{spark.sparkContext.getCheckpointDir()}/table-{uuid.uuid4().hex}"


def sample_texts(docs: DataFrame, chosen: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The texts of a few chosen ids in one partition, with the other column of `chosen`.

    `chosen` has a column `id`, one more, and a number of rows that its maker bounds, so it is sent to
    all readers of the texts. Of several texts with one id the first in order is taken.
    """
    value = next(c for c in chosen.columns if c != "id")
    texts = docs.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text")).where("text is not null")
    found = texts.join(F.broadcast(chosen), "id").groupBy("id").agg(F.min("text").alias("text"), F.max(value).alias(value))
    return found.select("text", value).repartition(1)


def give_back_memory() -> None:
    """Returns freed memory to the system, where its C library can."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def tidy(run):
    """A function over batches whose process gives its memory back at the end.

    Python workers wait for further tasks, and would hold on to the most that they ever used.
    """
    def tidied(batches):
        try:
            yield from run(batches)
        finally:
            give_back_memory()
    return tidied
