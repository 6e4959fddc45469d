"""Class templates: element-wise mean images, exact template matching and template distances."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .knn import arrow_matrix

MAX_TEMPLATES = 10_000


def class_templates(df: DataFrame, label: str = "label", pixels: str = "pixels", order_by: str = "image_id") -> DataFrame:
    """One mean image per label: label, template_order, n, pixels (doubles).

    Pixels are exploded and averaged per (label, position) with map-side partial aggregation,
    so a label holding most rows never reaches one task whole. ``template_order`` ranks labels
    by their smallest ``order_by`` value (order of first appearance).
    """
    sums = (
        df.select(label, F.posexplode(pixels).alias("__i", "__v"))
        .groupBy(label, "__i")
        .agg(F.avg(F.col("__v").cast("double")).alias("__m"))
    )
    means = sums.groupBy(label).agg(F.sort_array(F.collect_list(F.struct("__i", "__m"))).alias("__a"))
    heads = df.groupBy(label).agg(F.count(F.lit(1)).alias("n"), F.min(order_by).alias("__first"))
    ranked = heads.withColumn("template_order", (F.row_number().over(Window.orderBy("__first")) - 1).cast("int"))
    return ranked.join(means, label).select(
        label, "template_order", "n", F.transform("__a", lambda e: e["__m"]).alias("pixels")
    )


def match_templates(images: DataFrame, templates: DataFrame, pixels: str = "pixels") -> DataFrame:
    """Label of the template equal to the image in every pixel, else -1; adds prediction, matched.

    When several templates are equal the one with the highest ``template_order`` wins. The
    deduplicated templates (at most one per label) are broadcast for a hash join on the array.
    """
    uniq = templates.groupBy(F.col(pixels).alias("__p")).agg(F.max_by("label", "template_order").alias("__label"))
    joined = images.join(F.broadcast(uniq), images[pixels] == F.col("__p"), "left")
    return joined.withColumn("prediction", F.coalesce(F.col("__label"), F.lit(-1)).cast("int")).withColumn(
        "matched", F.col("__label").isNotNull()
    ).drop("__p", "__label")


def collect_templates(templates: DataFrame, pixels: str = "pixels") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(labels, template_order, matrix) of a bounded template table."""
    rows = templates.select("label", "template_order", pixels).limit(MAX_TEMPLATES + 1).collect()
    if len(rows) > MAX_TEMPLATES:
        raise ValueError(f"more than {MAX_TEMPLATES} templates")
    rows.sort(key=lambda r: r["template_order"])
    labels = np.array([r["label"] for r in rows], dtype=np.int64)
    order = np.array([r["template_order"] for r in rows], dtype=np.int64)
    mat = np.array([list(r[pixels]) for r in rows], dtype=np.float64) if rows else np.zeros((0, 0))
    return labels, order, mat


def template_distances(images: DataFrame, templates: DataFrame, id_col: str = "image_id", pixels: str = "pixels") -> DataFrame:
    """Euclidean distance from every image to every template: id, template_label, distance.

    The template matrix is model-sized (one row per class) and broadcast; each Arrow batch of
    images is scored against it with NumPy, so no pair table is built.
    """
    labels, _, mat = collect_templates(templates, pixels)
    model = images.sparkSession.sparkContext.broadcast((labels, mat))
    schema = T.StructType([
        T.StructField(id_col, T.LongType()),
        T.StructField("template_label", T.IntegerType()),
        T.StructField("distance", T.DoubleType()),
    ])

    def score(batches):
        labs, m = model.value
        for rb in batches:
            n = rb.num_rows
            if n == 0 or len(labs) == 0:
                continue
            x = arrow_matrix(rb.column(1), n)
            d = np.concatenate([np.sqrt(((x[s:s + 256, None, :] - m[None, :, :]) ** 2).sum(-1)) for s in range(0, n, 256)])
            ids = np.asarray(rb.column(0).to_numpy(zero_copy_only=False), dtype=np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(ids, len(labs))), pa.array(np.tile(labs, n).astype(np.int32)), pa.array(d.ravel())],
                names=[id_col, "template_label", "distance"],
            )

    return images.select(F.col(id_col).cast("long"), F.col(pixels).cast("array<double>")).mapInArrow(score, schema)
