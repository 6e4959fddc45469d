"""Labelled tab-separated data files, held as one row per raw line.

Line 1 of each file is its header. The column named exactly ``target`` is the Boolean label,
wherever it stands; every other cell must be a finite decimal number. Lines that break the
format go to quarantine with the first reason that applies, so every non-empty data line ends
up in exactly one of the two outputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TARGET = "target"


def _is_number(c: Column) -> Column:
    v = c.try_cast("double")
    return F.coalesce(c.rlike(NUMBER) & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), F.lit(False))


def lines_of(raw: DataFrame) -> DataFrame:
    """One row per (file, line) with one trailing carriage return removed."""
    return raw.dropDuplicates(["file_path", "line_no"]).select(
        "file_path", "line_no", F.regexp_replace("line", r"\r\z", "").alias("text")
    )


def headers(lines: DataFrame) -> DataFrame:
    """Per file: header cells, 1-based position of ``target`` (0 if absent), cell count."""
    h = lines.where(F.col("line_no") == 1).select("file_path", F.split("text", "\t", -1).alias("header"))
    return h.select(
        "file_path",
        "header",
        F.array_position("header", TARGET).cast("int").alias("target_pos"),
        F.size("header").alias("n_cells"),
    )


def parse(raw: DataFrame) -> DataFrame:
    """Every non-empty data line with ``reason`` (null when valid), ``features`` and ``label``."""
    lines = lines_of(raw)
    hdr = headers(lines)
    data = lines.where((F.col("line_no") > 1) & (F.col("text") != ""))
    cells = F.split("text", "\t", -1)
    d = data.join(hdr, "file_path", "left").withColumn("cells", cells)
    t = F.col("target_pos")
    target_cell = F.when(t > 0, F.try_element_at("cells", F.greatest(t, F.lit(1))))
    others = F.filter("cells", lambda c, i: i != t - 1)
    reason = (
        F.when(F.col("header").isNull() | (F.coalesce(t, F.lit(0)) == 0), F.lit("no_target"))
        .when(F.size("cells") != F.col("n_cells"), F.lit("cell_count"))
        .when(~_is_number(target_cell) | ~target_cell.try_cast("double").isin(0.0, 1.0), F.lit("bad_label"))
        .when(F.exists(others, lambda c: ~_is_number(c)), F.lit("bad_cell"))
    )
    d = d.withColumn("reason", reason)
    valid = F.col("reason").isNull()
    return d.select(
        "file_path",
        "line_no",
        "reason",
        F.when(valid, F.transform(others, lambda c: c.try_cast("double"))).alias("features"),
        F.when(valid, target_cell.try_cast("double") == 1.0).alias("label"),
    )


def load(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(labelled rows: file_path, line_no, features, label; quarantine: file_path, line_no, reason)."""
    parsed = parse(raw)
    rows = parsed.where(F.col("reason").isNull()).select("file_path", "line_no", "features", "label")
    quarantine = parsed.where(F.col("reason").isNotNull()).select("file_path", "line_no", "reason")
    return rows, quarantine


def feature_names(raw: DataFrame) -> DataFrame:
    """Per file with a target: column_index (0-based among features) and column_name."""
    h = headers(lines_of(raw)).where(F.col("target_pos") > 0)
    return h.select(
        "file_path", F.posexplode(F.filter("header", lambda c, i: i != F.col("target_pos") - 1)).alias("column_index", "column_name")
    ).withColumn("column_index", F.col("column_index").cast("int"))
