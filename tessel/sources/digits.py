"""Labelled digit images with a train/test split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_LABELS = tuple(range(10))
OTHER = -1  # stands for every class not listed when it appears among the labels


def validity(images: DataFrame) -> DataFrame:
    """Adds ``reason``: null for a usable image, else why it is quarantined."""
    reason = (
        F.when(F.col("label").isNull(), F.lit("null_label"))
        .when(F.col("pixels").isNull(), F.lit("null_pixels"))
        .when(F.size("pixels") != F.col("height") * F.col("width"), F.lit("pixel_count"))
    )
    return images.withColumn("reason", reason)


def load(images: DataFrame, labels: Sequence[int] = DEFAULT_LABELS) -> tuple[DataFrame, DataFrame]:
    """(kept images, quarantine) for the label list.

    With -1 among the labels every unlisted label becomes -1 first, so then no valid image is
    dropped. The label filter is pushed into the Parquet scan when -1 is absent.
    """
    labels = [int(x) for x in labels]
    checked = validity(images)
    quarantine = checked.where(F.col("reason").isNotNull()).select("image_id", "split", "reason")
    valid = checked.where(F.col("reason").isNull())
    if OTHER in labels:
        valid = valid.withColumn("label", F.when(F.col("label").isin(labels), F.col("label")).otherwise(F.lit(OTHER)))
    kept = valid.where(F.col("label").isin(labels)).select(
        "image_id", "split", F.col("label").cast("int").alias("label"), "height", "width", "pixels"
    )
    return kept, quarantine
