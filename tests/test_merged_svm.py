"""Classifiers fitted in parts equal a single fit on all rows."""

import numpy as np
import pytest

from tessel.operators import svm
from tessel.operators.merged_svm import decide, fit_merged, fit_pairwise
from tessel.plans import digits, tsv


@pytest.mark.parametrize("kernel", [svm.Kernel("rbf", gamma=2.0), svm.Kernel("linear")])
def test_a_table_split_over_many_parts_gives_the_decisions_of_one_fit(spark, kernel):
    rng = np.random.default_rng(3)
    rows = []
    for key, n in (("a", 700), ("b", 90), ("one label", 120)):
        x = rng.normal(size=(n, 3))
        y = (x[:, 0] + 0.5 * x[:, 1] ** 2 + 0.4 * rng.normal(size=n) > 0.3) | (key == "one label")
        rows += [(key, i, v.tolist(), bool(t)) for i, (v, t) in enumerate(zip(x, y))]
    table = spark.createDataFrame(rows, "key string, id long, features array<double>, label boolean").repartition(5)
    models = fit_merged(table, "key", kernel, 1.0, part_rows=60)
    got = {(r.key, r.id): (r.decision, r.prediction) for r in decide(table, models, "key", kernel, block_rows=100).collect()}
    assert len(got) == len(rows)
    for key in ("a", "b"):
        own = [r for r in rows if r[0] == key]
        x, y = np.array([r[2] for r in own]), np.array([r[3] for r in own])
        expected = svm.fit(x, y, kernel, 1.0, eps=1e-8).decision(x)
        assert max(abs(got[key, r[1]][0] - e) for r, e in zip(own, expected)) < 1e-3
    assert {got["one label", i] for i in range(120)} == {(None, True)}


def test_large_files_are_fitted_whole(spark, small):
    one, parts = (tsv.svm_fit(spark, small, max_rows=n).toPandas().sort_values(["file_path", "line_no"]) for n in (10**6, 50))
    assert len(one) == len(parts) > 100
    assert np.allclose(one.decision.astype(float), parts.decision.astype(float), atol=1e-3, equal_nan=True)


def test_pairwise_votes_equal_single_fits(spark):
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(4, 5)) * 1.5
    labels = rng.integers(0, 4, 400)
    x = centres[labels] + rng.normal(size=(400, 5))
    classes = np.array([1, 3, 4, 9])
    table = spark.createDataFrame([(i, v.tolist(), int(classes[c])) for i, (v, c) in enumerate(zip(x, labels))], "id long, features array<float>, label int")
    model = fit_pairwise(table.repartition(4), 1.0, part_rows=50)
    x = x.astype(np.float32).astype(float)
    votes = np.zeros((400, 4))
    for (low, high), found in zip(model.pairs, model.decisions(x).T):
        own = np.isin(labels, (low, high))
        expected = svm.fit(x[own], labels[own] == low, svm.Kernel("linear"), 1.0, eps=1e-8).decision(x)
        assert np.abs(found - expected).max() < 1e-3
        votes[np.arange(400), np.where(expected > 0, low, high)] += 1
    assert (model.predict(x) == classes[votes.argmax(1)]).mean() > 0.99
    assert fit_pairwise(table.limit(0), 1.0) is None
    assert set(fit_pairwise(table.where("label = 3"), 1.0).predict(x)) == {3}


def test_most_test_digits_are_recognised(spark, data_root):
    got = digits.svm_predict(spark, f"{data_root}/sf0.01").toPandas()
    assert got.image_id.is_unique and (got.label == got.prediction).mean() > 0.7


def test_merged_fit_keeps_the_type_of_its_rows(spark):
    rng = np.random.default_rng(3)
    x = rng.random((60, 3))
    labels = x[:, 0] + rng.normal(0, 0.3, 60) > 0.5
    rows = spark.createDataFrame([("a", i, v.tolist(), bool(l)) for i, (v, l) in enumerate(zip(x, labels))],
                                 "key string, id long, features array<float>, label boolean")
    found = fit_merged(rows, "key", svm.Kernel("linear"), 1.0, part_rows=20)
    assert found.schema["features"].dataType.simpleString() == "array<float>" and found.count() > 2
