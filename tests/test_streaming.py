"""Streams that stop and go on, with late rows, end with the results of the batch jobs."""

import tempfile

import pytest
from pyspark.sql import functions as F
from tessel.sources import grid as source

WINDOW, BATCH = 200, 100


@pytest.fixture(scope="module")
def halves(spark, small):
    """Both tables cut in two by line; a tenth of the early lines comes late, with an earlier time."""
    work = tempfile.mkdtemp(prefix="tessel-stream-test-")
    late = F.expr("line_no > 500 or line_no % 97 = 5")

    def add(part: int):
        for name in ("grid_ticks", "grid_labels"):
            rows = spark.read.parquet(f"{small}/{name}.parquet")
            again = rows.where("line_no % 211 = 3").withColumn("received_at", F.expr("received_at - interval 1 day"))
            rows = rows.where(late).unionByName(again) if part else rows.where(~late)
            rows.write.mode("append").parquet(f"{work}/{name}")
    return work, add


def test_a_day_that_the_encoder_lacks_goes_to_quarantine(spark, small):
    ticks, labels = (spark.read.parquet(f"{small}/{name}.parquet") for name in ("grid_ticks", "grid_labels"))
    encoder = source.fit_day_encoder(ticks).where("day != 3")
    _, quarantine = source.load_stream(ticks, labels, encoder)
    assert quarantine.where("reason = 'unseen_day'").count() > 0
