"""The parallel feed evaluations equal a plain replay of each feed, one batch after the other."""

import numpy as np
import pytest

from tessel.operators import svm
from tessel.plans import grid, grid_svm

WINDOW, BATCH = 120, 50


@pytest.fixture(scope="module")
def feeds(spark, small):
    """Features, labels and line numbers of every feed, in order."""
    rows = grid.encoded_stream(spark, small)[0].toPandas().sort_values(["feed_id", "seq"])
    return {feed: (np.array(own.features.tolist()), own.label.to_numpy(bool), own.line_no.to_numpy()) for feed, own in rows.groupby("feed_id")}


def test_sliding_classifier(spark, small, feeds):
    want = {}
    for feed, (x, y, _) in feeds.items():
        for batch, start in enumerate(range(WINDOW, len(y), BATCH)):
            model = svm.fit(x[start - WINDOW:start], y[start - WINDOW:start], grid_svm.KERNEL, grid_svm.C)
            right = model.predict(x[start:start + BATCH]) == y[start:start + BATCH]
            want[feed, batch] = len(right), right.sum()
    got = {(r.feed_id, r.batch_id): (r.n, r.n_correct) for r in grid_svm.prequential_svm(spark, small, WINDOW, BATCH).collect()}
    assert got == want and len(want) > 10


def test_incremental_classifier_and_the_age_of_its_support_vectors(spark, small, feeds):
    want, ages = {}, set()
    for feed, (x, y, lines) in feeds.items():
        model, held = None, np.arange(min(BATCH, len(y)))
        for batch, start in enumerate(range(0, len(y), BATCH), -1):
            new = np.arange(start, min(start + BATCH, len(y)))
            if model is not None:
                right = (model.predict(x[new]) == y[new]).sum()
                # The newest row of the batch has age 1.
                held = held[new[-1] + 1 - held <= WINDOW]
                ages |= {(feed, batch, lines[i], i, new[-1] + 1 - i) for i in held}
                held = np.concatenate([held, new])
            model = svm.fit(x[held], y[held], grid_svm.KERNEL, grid_svm.C)
            held = held[model.support]
            if batch >= 0:
                want[feed, batch] = len(new), right, len(held)
    got = grid_svm.prequential_isvm(spark, small, WINDOW, BATCH).collect()
    assert {(r.feed_id, r.batch_id): (r.n, r.n_correct, r.n_support) for r in got} == want and len(want) > 10
    survivors = grid_svm.isvm_support_vectors(spark, small, WINDOW, BATCH).select("feed_id", "batch_id", "line_no", "seq", "age")
    assert set(map(tuple, survivors.collect())) == ages
