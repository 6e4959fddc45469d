"""Electricity-market feeds: readings and labels arriving separately, paired into a labelled stream.

A reading and its label share ``(feed_id, line_no)``. Both tables carry repeats and resends;
the copy with the earliest ``received_at`` wins. Pairs with a usable label and complete
features become rows of the encoded stream; everything else goes to quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.encoding import fit_cyclical
from ..operators.rows import with_seq

KEY = ["feed_id", "line_no"]
# Raw columns 3, 5, 6, 7 and 8 are used as they are; column 2 (day) is encoded cyclically;
# columns 1 (date_frac) and 4 (price_a) are dropped.
PLAIN_FEATURES = ["period", "demand_a", "price_b", "demand_b", "transfer"]
REQUIRED = ["day", *PLAIN_FEATURES]
N_FEATURES = 2 + len(PLAIN_FEATURES)


def earliest_copy(df: DataFrame, keys=KEY, ts: str = "received_at") -> DataFrame:
    """One row per key: the copy with the earliest ``ts`` (partial aggregation map-side)."""
    rest = [c for c in df.columns if c not in keys]
    return df.groupBy(*keys).agg(F.min_by(F.struct(*rest), F.col(ts)).alias("__row")).select(*keys, "__row.*")


def fit_day_encoder(ticks: DataFrame) -> DataFrame:
    """Cyclical encoding of the weekday over every non-null ``day`` of the readings."""
    enc = fit_cyclical(ticks.select("day"), [], "day")
    return enc.select(F.col("day").cast("int").alias("day"), "step", "angle", "sin", "cos")


def pair(ticks: DataFrame, labels: DataFrame) -> DataFrame:
    """Full pairing of deduplicated readings and labels with the first reason that applies.

    Both sides are aggregated on ``(feed_id, line_no)``, so the outer join needs no further shuffle.
    """
    t = earliest_copy(ticks.select(*KEY, "exchange", *REQUIRED, "received_at")).withColumn("__t", F.lit(True))
    lab = earliest_copy(labels.select(*KEY, "label", "received_at")).select(*KEY, "label", F.lit(True).alias("__l"))
    j = t.drop("received_at").join(lab, KEY, "full_outer")
    reason = (
        F.when(F.col("__l").isNull(), F.lit("no_label"))
        .when(F.col("__t").isNull(), F.lit("no_reading"))
        .when(F.col("label").isNull() | ~F.col("label").isin(0, 1), F.lit("bad_label"))
        .when(_any_null(REQUIRED), F.lit("missing_value"))
    )
    return j.withColumn("reason", reason)


def _any_null(cols) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | F.col(c).isNull()
    return out


def features() -> Column:
    """The feature vector of a reading that has its weekday's sine and cosine."""
    return F.array("sin", "cos", *[F.col(c).cast("double") for c in PLAIN_FEATURES])


def encode_readings(ticks: DataFrame, encoder: DataFrame) -> DataFrame:
    """Complete readings with their ``features``, whether or not they have a label."""
    known = ticks.where(~_any_null(REQUIRED)).join(F.broadcast(encoder.select("day", "sin", "cos")), "day")  # a row per weekday
    return known.withColumn("features", features())


def load_stream(ticks: DataFrame, labels: DataFrame, encoder: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(encoded stream, quarantine). The stream gets ``seq``, the 0-based position per feed.

    Without an ``encoder`` one is fitted on these readings. A day that the encoder has not seen
    sends its row to quarantine.
    """
    encoder = fit_day_encoder(ticks) if encoder is None else encoder
    encoded = pair(ticks, labels).join(encoder.select("day", "sin", "cos"), "day", "left")
    encoded = encoded.withColumn("reason", F.coalesce("reason", F.when(F.col("sin").isNull(), F.lit("unseen_day"))))
    accepted = encoded.where(F.col("reason").isNull()).select(
        *KEY, "exchange", features().alias("features"), (F.col("label") == 1).alias("label"))
    return with_seq(accepted, ["feed_id"], ["line_no"], "seq"), encoded.where(F.col("reason").isNotNull()).select(*KEY, "reason")
