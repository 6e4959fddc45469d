"""Jobs over decoded scan files: listing, grey conversion, resampling and image-set loading."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ..sources import scans as source
from .common import stored, table


def folder_listing(spark, base, extension: str = "tif") -> DataFrame:
    return source.listing(table(spark, base, "image_files"), extension)


def grayscale(spark, base) -> DataFrame:
    return source.grey_images(table(spark, base, "image_files"))


def resize(spark, base, side: int = 32) -> DataFrame:
    return source.grey_images(table(spark, base, "image_files"), side)


def folder_load(spark, base, side: int = 128, path: str | None = None) -> DataFrame:
    """Every decoded scan as a square grey image, stored at ``path``."""
    images, _ = source.load_folder(table(spark, base, "image_files"), side)
    return stored(images, "image-set", path)


def folder_quarantine(spark, base, side: int = 128) -> DataFrame:
    _, quarantine = source.load_folder(table(spark, base, "image_files"), side)
    return quarantine
