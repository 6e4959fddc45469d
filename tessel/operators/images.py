"""Element-wise image transforms on row-major pixel arrays, all as JVM array expressions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKET_BITS = 16
_COLLECT_LIMIT = 200_000


def binarize(pixels: Column, threshold: float) -> Column:
    """True where value >= threshold (a value equal to the threshold is true)."""
    return F.transform(pixels, lambda x: x >= F.lit(threshold))


def to_bipolar(pixels: Column) -> Column:
    """Booleans to +1 / -1 doubles."""
    return F.transform(pixels, lambda x: F.when(x, F.lit(1.0)).otherwise(F.lit(-1.0)))


def from_bipolar(values: Column) -> Column:
    """Back to Booleans: x >= 0 is true."""
    return F.transform(values, lambda x: x >= 0)


def mask_right(pixels: Column, width: Column, ratio: float) -> Column:
    """Set the rightmost ``ratio`` of columns to false; keep = round(width·(1 − ratio)), halves to even."""
    if not 0.0 <= ratio <= 1.0:
        raise ValueError("ratio must lie in [0, 1]")
    keep = F.bround(width.cast("double") * F.lit(1.0 - ratio), 0)
    return F.transform(pixels, lambda p, i: p & ((i % width) < keep))


def pixels_long(df: DataFrame, id_col: str = "image_id", pixels: str = "pixels", width: str = "width") -> DataFrame:
    """One row per pixel: id, row, col, value (row-major, 0-based)."""
    exploded = df.select(id_col, width, F.posexplode(pixels).alias("__i", "value"))
    return exploded.select(
        id_col,
        (F.col("__i") / F.col(width)).cast("int").alias("row"),
        (F.col("__i") % F.col(width)).cast("int").alias("col"),
        "value",
    )


def _pixel_key(seed: int, id_col: Column, i: Column) -> Column:
    """Seeded 64-bit hash of a pixel; independent of partitioning."""
    return F.xxhash64(F.lit(seed).cast("long"), id_col.cast("long"), i.cast("int"))


def _kth_smallest_key(df: DataFrame, m: int, seed: int, id_col: str, pixels: str):
    """The m-th smallest (hash, id, position) over all pixels of ``df``, found exactly.

    Hashes are bucketed 16 bits at a time from the top; each pass counts the pixels of every
    bucket (map-side aggregation, at most 65,536 rows to the driver), keeps the bucket holding
    the m-th key and narrows to it. Once a bucket is small it is collected and sorted.
    """
    keys = df.select(F.col(id_col).cast("long").alias("id"), F.posexplode(pixels).alias("i", "__v")).select(
        "id", F.col("i").cast("int").alias("i"), _pixel_key(seed, F.col("id"), F.col("i")).alias("h")
    )
    prefix_filter = F.lit(True)
    remaining = m
    for level in range(64 // _BUCKET_BITS):
        shift = 64 - _BUCKET_BITS * (level + 1)
        bucket = F.shiftright(F.col("h"), shift) if level == 0 else F.shiftright(F.col("h"), shift).bitwiseAND(F.lit((1 << _BUCKET_BITS) - 1))
        counts = sorted(
            (r["b"], r["n"]) for r in keys.where(prefix_filter).groupBy(bucket.alias("b")).agg(F.count(F.lit(1)).alias("n")).collect()
        )
        for b, n in counts:
            if remaining <= n:
                chosen, size = b, n
                break
            remaining -= n
        else:
            raise ValueError("fewer pixels than requested flips")
        prefix_filter = prefix_filter & (bucket == F.lit(chosen))
        if size <= _COLLECT_LIMIT:
            rows = sorted((r["h"], r["id"], r["i"]) for r in keys.where(prefix_filter).collect())
            return rows[remaining - 1]
    raise ValueError("hash selection did not converge")


def add_noise(df: DataFrame, ratio: float, seed: int, id_col: str = "image_id", pixels: str = "pixels") -> DataFrame:
    """Flip exactly round(T·ratio) pixels (halves to even) of the whole set, T = all pixels.

    Every pixel gets a seeded hash; the m pixels with the smallest (hash, id, position) flip,
    so each set of m pixels is equally likely and the draw does not depend on partitioning.
    Adds ``n_flipped``.
    """
    if not 0.0 <= ratio <= 1.0:
        raise ValueError("ratio must lie in [0, 1]")
    total = df.select(F.sum(F.size(pixels)).alias("t")).first()["t"] or 0
    m = int(np.round(total * ratio))
    if m == 0:
        return df.withColumn("n_flipped", F.lit(0))
    h0, id0, i0 = _kth_smallest_key(df, m, seed, id_col, pixels)
    limit = F.struct(F.lit(h0).cast("long").alias("h"), F.lit(id0).cast("long").alias("id"), F.lit(i0).cast("int").alias("i"))
    ident = F.col(id_col)
    mask = F.transform(
        F.col(pixels),
        lambda p, i: F.struct(_pixel_key(seed, ident, i).alias("h"), ident.cast("long").alias("id"), i.cast("int").alias("i")) <= limit,
    )
    return (
        df.withColumn("__mask", mask)
        .withColumn(pixels, F.zip_with(F.col(pixels), F.col("__mask"), lambda p, f: p != f))
        .withColumn("n_flipped", F.size(F.filter(F.col("__mask"), lambda f: f)).cast("int"))
        .drop("__mask")
    )


def random_images(spark, n: int, side: int, seed: int) -> DataFrame:
    """``n`` square binary images, each pixel true with probability ½ (seeded hash per pixel)."""
    return spark.range(n).select(
        F.col("id").alias("image_id"),
        F.lit(side).alias("height"),
        F.lit(side).alias("width"),
        F.transform(F.sequence(F.lit(0), F.lit(side * side - 1)), lambda i: _pixel_key(seed, F.col("id"), i).bitwiseAND(F.lit(1).cast("long")) == 1).alias("pixels"),
    )
