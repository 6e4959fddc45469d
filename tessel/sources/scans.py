"""Decoded scan files: folder listing, grey levels and square resampling.

Pixel bytes are decoded with NumPy inside Arrow tasks, one image at a time; the listing and
all filtering stay in Spark expressions so they reach the Parquet scan.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Luma weights of red, green and blue for the grey level of a colour pixel.
LUMA_RED, LUMA_GREEN, LUMA_BLUE = 0.299, 0.587, 0.114


def folder_of(path: Column) -> Column:
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def name_of(path: Column) -> Column:
    return F.regexp_extract(path, r"([^/]*)$", 1)


def has_extension(extension: str) -> Column:
    return F.upper(name_of(F.col("path"))).endswith("." + extension.upper())


def stem_of(path: Column, extension: str) -> Column:
    name = name_of(path)
    return F.substring(name, F.lit(1), F.length(name) - F.lit(len(extension) + 1))


def listing(files: DataFrame, extension: str = "tif") -> DataFrame:
    """Files whose name ends with '.' + extension, ignoring case: path, folder, stem.

    Not recursive: a file belongs only to the folder that directly holds it. Names starting
    with '.' or '_' are listed like any other, and so are files that failed to decode.
    """
    path = F.col("path")
    return files.where(has_extension(extension)).select("path", folder_of(path).alias("folder"), stem_of(path, extension).alias("stem"))


def grey(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    """Grey levels in [0, 1] of row-major pixel bytes (blue, green, red, alpha order)."""
    raw = np.frombuffer(data, dtype=np.uint8).astype(np.float64)
    if channels == 1:
        return raw[: height * width] / 255.0
    px = raw[: height * width * channels].reshape(height * width, channels)
    return (LUMA_RED * px[:, 2] + LUMA_GREEN * px[:, 1] + LUMA_BLUE * px[:, 0]) / 255.0


def resize(img: np.ndarray, height: int, width: int, side: int) -> np.ndarray:
    """Bilinear resampling to side × side with pixel centres at half-integer positions.

    Output (r, c) samples the source at ((r+0.5)·H/side − 0.5, (c+0.5)·W/side − 0.5), each
    coordinate clamped to the image.
    """
    src = img.reshape(height, width)

    def axis(n_src: int):
        pos = np.clip((np.arange(side) + 0.5) * n_src / side - 0.5, 0.0, n_src - 1)
        lo = np.floor(pos).astype(np.int64)
        hi = np.minimum(lo + 1, n_src - 1)
        return lo, hi, pos - lo

    r0, r1, fr = axis(height)
    c0, c1, fc = axis(width)
    top = src[r0][:, c0] * (1 - fc) + src[r0][:, c1] * fc
    bottom = src[r1][:, c0] * (1 - fc) + src[r1][:, c1] * fc
    return (top * (1 - fr)[:, None] + bottom * fr[:, None]).ravel()


GREY_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("pixels", T.ArrayType(T.DoubleType())),
])


def grey_images(files: DataFrame, side: int | None = None) -> DataFrame:
    """Grey image of every decoded file (height > 0), optionally resampled to side × side."""
    decoded = files.where(F.col("height") > 0).select("path", "height", "width", "n_channels", "data")

    def convert(batches):
        for rb in batches:
            paths = rb.column(0).to_pylist()
            hs = rb.column(1).to_pylist()
            ws = rb.column(2).to_pylist()
            cs = rb.column(3).to_pylist()
            datas = rb.column(4).to_pylist()
            out_h, out_w, pix = [], [], []
            for h, w, c, d in zip(hs, ws, cs, datas):
                g = grey(d, h, w, c)
                if side is not None:
                    g = resize(g, h, w, side)
                    h = w = side
                out_h.append(h)
                out_w.append(w)
                pix.append(g)
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array(out_h, pa.int32()), pa.array(out_w, pa.int32()),
                 pa.array(pix, pa.list_(pa.float64()))],
                names=GREY_SCHEMA.names,
            )

    return decoded.mapInArrow(convert, GREY_SCHEMA)


def load_folder(files: DataFrame, side: int = 128, extension: str = "tif") -> tuple[DataFrame, DataFrame]:
    """(image set, quarantine): matching files as side × side grey images, and those that did not decode."""
    path = F.col("path")
    images = grey_images(files.where(has_extension(extension)), side)
    images = images.select("path", folder_of(path).alias("folder"), stem_of(path, extension).alias("stem"), "height", "width", "pixels")
    return images, listing(files.where("height <= 0"), extension)
