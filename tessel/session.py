"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "tessel",
                  checkpoint: str | None = None) -> SparkSession:
    """A session tuned for this library: AQE on (coalescing, skew joins), UTC, Arrow batches."""
    builder = SparkSession.builder
    if checkpoint:
        builder = builder.config(CHECKPOINT_CONF, checkpoint)
    spark = (
        builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "16g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and stream state.

    It comes from ``spark.checkpoint.dir``. Only a local-mode session without that setting
    gets a fresh private folder; a cluster session without it is an error, because a
    machine-local folder does not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="tessel-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def fresh_subdir(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for one run's tables or stream state."""
    base = checkpoint_dir(spark)
    return f"{base}/{name}-{os.getpid()}-{next(_counter)}-{os.urandom(4).hex()}"


def _count():
    i = 0
    while True:
        i += 1
        yield i


_counter = _count()
