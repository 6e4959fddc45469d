"""Jobs over the labelled digit images: loading, transforms, templates, Hopfield memory and kNN."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import hopfield, images as img
from ..operators.knn import arrow_matrix, knn_join, majority_vote
from ..operators.merged_svm import fit_pairwise
from ..operators.rows import concat_ordered, select_positions, with_seq
from ..operators.templates import class_templates, match_templates, template_distances
from ..sources import digits as source
from .common import stored, table
from .grid import accuracy_by

HOPFIELD_LABELS = (2, 8)
THRESHOLD = 0.5
K = 9
NOISE_SEED = 20250101
NOISE_RATIOS = (0.05, 0.1, 0.2)
KNN_BLOCK_ROWS = 1024


def digit_set(spark: SparkSession, base: str, labels: Sequence[int] = source.DEFAULT_LABELS) -> DataFrame:
    kept, _ = source.load(table(spark, base, "digit_images"), labels)
    return kept


def set_load(spark, base, labels=source.DEFAULT_LABELS, path: str | None = None) -> DataFrame:
    """Valid images of the chosen classes, stored at ``path``: image_id, split, label, height, width, pixels."""
    return stored(digit_set(spark, base, labels), "digit-set", path)


def set_quarantine(spark, base) -> DataFrame:
    _, quarantine = source.load(table(spark, base, "digit_images"))
    return quarantine


def binarized(spark, base, labels=source.DEFAULT_LABELS, threshold=THRESHOLD) -> DataFrame:
    d = digit_set(spark, base, labels)
    return d.select("image_id", "split", "label", "width", img.binarize(F.col("pixels"), threshold).alias("pixels"))


def binarize(spark, base, threshold=THRESHOLD) -> DataFrame:
    return binarized(spark, base, threshold=threshold).select("image_id", "split", "label", "pixels")


def pixels_long(spark, base) -> DataFrame:
    return img.pixels_long(digit_set(spark, base))


def select_instances(spark, base, positions: Sequence[int] = (5, 0, 5, 2)) -> DataFrame:
    """Training images by an ordered list of positions (0-based, by image_id)."""
    train = with_seq(digit_set(spark, base).where(F.col("split") == "train").select("image_id", "label"), [], ["image_id"])
    return select_positions(train, positions).select("out_pos", "position", "image_id", "label")


def concat_splits(spark, base) -> DataFrame:
    """Train rows by image_id, then test rows by image_id, with their position ``seq``."""
    d = digit_set(spark, base).select("image_id", "split", "label")
    return concat_ordered(d.where(F.col("split") == "train"), d.where(F.col("split") == "test"), ["image_id"]).select(
        "seq", "image_id", "split", "label"
    )


def templates_of(spark, base, labels=source.DEFAULT_LABELS) -> DataFrame:
    train = digit_set(spark, base, labels).where(F.col("split") == "train")
    return class_templates(train)


def class_templates_job(spark, base) -> DataFrame:
    return templates_of(spark, base)


def template_distances_job(spark, base) -> DataFrame:
    return template_distances(digit_set(spark, base), templates_of(spark, base))


def nearest_template_accuracy(spark, base) -> DataFrame:
    """Each image predicted as its nearest template (ties to the lower template_order)."""
    t = templates_of(spark, base)
    d = template_distances(digit_set(spark, base), t)
    order = t.select(F.col("label").alias("template_label"), "template_order")
    best = (
        d.join(F.broadcast(order), "template_label")
        .groupBy("image_id")
        .agg(F.min_by("template_label", F.struct("distance", "template_order")).alias("prediction"))
    )
    truth = digit_set(spark, base).select("image_id", "split", "label")
    return accuracy_by(best.join(truth, "image_id"), ["split"])


def binary_templates(spark, base, labels=HOPFIELD_LABELS, threshold=THRESHOLD) -> DataFrame:
    t = templates_of(spark, base, labels)
    return t.select("label", "template_order", img.binarize(F.col("pixels"), threshold).alias("pixels"))


def template_match(spark, base, labels=HOPFIELD_LABELS, threshold=THRESHOLD) -> DataFrame:
    b = binarized(spark, base, labels, threshold)
    return match_templates(b, binary_templates(spark, base, labels, threshold)).select(
        "image_id", "split", "label", "prediction", "matched"
    )


def mask_right(spark, base, ratio: float = 0.25) -> DataFrame:
    b = binarized(spark, base)
    return b.select("image_id", img.mask_right(F.col("pixels"), F.col("width"), ratio).alias("pixels"))


def add_noise(spark, base, ratio: float = 0.5, seed: int = NOISE_SEED) -> DataFrame:
    b = binarized(spark, base, HOPFIELD_LABELS).select("image_id", "pixels")
    return img.add_noise(b, ratio, seed).select("image_id", "pixels", "n_flipped")


def memory_of(spark, base, labels=HOPFIELD_LABELS, threshold=THRESHOLD) -> hopfield.HopfieldMemory:
    return hopfield.HopfieldMemory.fit(binary_templates(spark, base, labels, threshold), order="template_order")


def hopfield_weights(spark, base, labels=HOPFIELD_LABELS, threshold=THRESHOLD) -> DataFrame:
    return hopfield.weights(binary_templates(spark, base, labels, threshold))


def hopfield_step(spark, base, labels=HOPFIELD_LABELS, threshold=THRESHOLD) -> DataFrame:
    mem = memory_of(spark, base, labels, threshold)
    return hopfield.run(binarized(spark, base, labels, threshold), mem, "step")


def hopfield_step_real(spark, base, labels=HOPFIELD_LABELS, threshold=THRESHOLD) -> DataFrame:
    mem = memory_of(spark, base, labels, threshold)
    return hopfield.run(binarized(spark, base, labels, threshold), mem, "step_real")


def hopfield_recall(spark, base, labels=HOPFIELD_LABELS, threshold=THRESHOLD, max_steps: int = 1000) -> DataFrame:
    mem = memory_of(spark, base, labels, threshold)
    return hopfield.run(binarized(spark, base, labels, threshold), mem, "recall", max_steps=max_steps)


def _recall_accuracy(spark, base, states: DataFrame, labels, threshold, keys=("split",)) -> DataFrame:
    """Recall every state, match it against the binarised templates, score per key."""
    mem = memory_of(spark, base, labels, threshold)
    recalled = hopfield.run(states.select("image_id", "pixels"), mem, "recall")
    matched = match_templates(recalled, binary_templates(spark, base, labels, threshold))
    truth = states.drop("pixels")
    return accuracy_by(matched.select("image_id", "prediction").join(truth, "image_id"), list(keys))


def hopfield_digit_accuracy(spark, base, labels=HOPFIELD_LABELS, threshold=THRESHOLD) -> DataFrame:
    states = binarized(spark, base, labels, threshold).select("image_id", "split", "label", "pixels")
    return _recall_accuracy(spark, base, states, labels, threshold)


def crop_recall_accuracy(spark, base, ratio: float = 0.25, labels=HOPFIELD_LABELS, threshold=THRESHOLD) -> DataFrame:
    b = binarized(spark, base, labels, threshold)
    states = b.select("image_id", "split", "label", img.mask_right(F.col("pixels"), F.col("width"), ratio).alias("pixels"))
    return _recall_accuracy(spark, base, states, labels, threshold)


def noise_recall_accuracy(spark, base, ratios=NOISE_RATIOS, seed: int = NOISE_SEED, labels=HOPFIELD_LABELS, threshold=THRESHOLD) -> DataFrame:
    """Recall accuracy per split after flipping an exact share of all pixels, per noise ratio."""
    b = binarized(spark, base, labels, threshold).select("image_id", "split", "label", "pixels")
    out = None
    for r in ratios:
        noisy = img.add_noise(b, r, seed).drop("n_flipped").withColumn("ratio", F.lit(float(r)))
        acc = _recall_accuracy(spark, base, noisy, labels, threshold, keys=("ratio", "split"))
        out = acc if out is None else out.unionByName(acc)
    return out.select("ratio", "split", "n", "n_correct", "accuracy")


def knn_neighbours(spark, base, k: int = K) -> DataFrame:
    d = digit_set(spark, base)
    test = d.where(F.col("split") == "test").select(F.col("image_id").alias("test_id"), F.col("pixels").alias("features"))
    train = d.where(F.col("split") == "train").select(
        F.col("image_id").alias("train_id"), F.col("pixels").alias("features"), F.col("label").alias("n_label")
    )
    return knn_join(test, train, k, query_id="test_id", cand_order="train_id", payload=["n_label"], block_rows=KNN_BLOCK_ROWS)


def knn_join_job(spark, base, k: int = K) -> DataFrame:
    return knn_neighbours(spark, base, k).select("test_id", F.col("rank").cast("int").alias("rank"), "train_id", "distance")


def knn_predict(spark, base, k: int = K) -> DataFrame:
    votes = majority_vote(knn_neighbours(spark, base, k), ["test_id"], label="n_label")
    truth = digit_set(spark, base).where(F.col("split") == "test").select(F.col("image_id").alias("test_id"), "label")
    return votes.join(truth, "test_id").select("test_id", "label", F.col("prediction").cast("int").alias("prediction"))


def knn_accuracy(spark, base, k: int = K) -> DataFrame:
    p = knn_predict(spark, base, k)
    return p.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col("label")).alias("n_correct")).withColumn(
        "accuracy", F.col("n_correct") / F.col("n")
    )


def svm_predict(spark, base, C: float = 1.0) -> DataFrame:
    """The digit of every test image by the votes of linear classifiers between all pairs of digits.

    They are fitted on all training images; without any, predictions are null.
    """
    d = digit_set(spark, base)
    train = d.where("split = 'train'").select(F.col("image_id").alias("id"), F.col("pixels").alias("features"), "label")
    model = fit_pairwise(train, C)
    test = d.where("split = 'test'").select("image_id", "label", "pixels")
    if model is None:
        return test.select("image_id", "label", F.lit(None).cast("int").alias("prediction"))

    def predict(batches):
        for rb in batches:
            found = model.predict(arrow_matrix(rb.column(2), rb.num_rows)) if rb.num_rows else []
            yield pa.RecordBatch.from_arrays([rb.column(0), rb.column(1), pa.array(found, pa.int32())], names=["image_id", "label", "prediction"])

    return test.mapInArrow(predict, "image_id long, label int, prediction int")
