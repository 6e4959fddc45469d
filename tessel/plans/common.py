"""Access to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import fresh_subdir


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def stored(frame: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Writes a result once and returns it as read back.

    ``path`` must not exist yet. Without it the table goes to a new folder under the checkpoint folder,
    whose name starts with ``name``.
    """
    path = path or fresh_subdir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)
