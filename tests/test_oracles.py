"""Every job with reference SQL equals that SQL run by DuckDB over the same tables."""

import pytest

from oracle import duckdb_frame, mismatches
from tessel.plans import digits, digits_sql


def test_hopfield_weights_match_reference_sql(spark, small):
    expected = duckdb_frame(digits_sql.HOPFIELD_WEIGHTS, small)
    got = digits.hopfield_weights(spark, small)
    assert mismatches(got, expected, ["i", "j"]) == []
