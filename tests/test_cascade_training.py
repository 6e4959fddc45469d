"""Training of cascade networks with several outputs, own activations and one network per file."""

import numpy as np
import pytest
from tessel.plans import tsv


def test_units_of_every_file(spark, small):
    units = tsv.cascade_units(spark, small, epochs=2).toPandas()
    widths = {r.file_path: len(r.features) for r in tsv.rows_of(spark, small).collect()}
    assert set(units.file_path) == set(widths)
    for path, own in units.groupby("file_path"):
        shapes = sorted((u.layer, u.unit, u.activation, len(u.weights)) for u in own.itertuples())
        assert shapes == [("hidden", h, "tanh", widths[path] + h) for h in range(4)] + [("output", 0, "sigmoid", widths[path] + 4)]
