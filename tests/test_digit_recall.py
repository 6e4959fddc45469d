"""Recall and network scores of digit images against the same rules written out for single images."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tessel.operators import hopfield
from tessel.plans import digits


@pytest.fixture(scope="module")
def recalled(spark, small):
    """Splits, labels, binary images and binary templates of the digits 2 and 8, and a recall by full weights."""
    rows = digits.binarized(spark, small, digits.HOPFIELD_LABELS).collect()
    templates = {r.label: np.where(np.array(r.pixels, float) >= 0.5, 1, -1) for r in digits.class_templates_job(spark, small).collect()
                 if r.label in digits.HOPFIELD_LABELS}
    weights = sum(np.outer(t, t) for t in templates.values())
    np.fill_diagonal(weights, 0)

    def recall(pixels):
        states = [np.where(pixels, 1, -1)]
        for k in range(1, 1001):
            states.append(np.where(weights @ states[-1] >= 0, 1, -1))
            if (states[k] == states[k - 1]).all():
                return states[k], "fixed", k
            if k > 1 and (states[k] == states[k - 2]).all():
                return states[k], "cycle", k
        return states[-1], "limit", 1000

    def accuracy(change=lambda pixels: pixels):
        n, right = Counter(), Counter()
        for r in rows:
            state, _, _ = recall(change(np.array(r.pixels)))
            found = [label for label, t in templates.items() if (t == state).all()]
            n[r.split] += 1
            right[r.split] += r.label == (max(found) if found else -1)
        return {split: (n[split], right[split]) for split in n}
    return rows, recall, accuracy


def test_recall_of_every_image(spark, small, recalled):
    rows, recall, _ = recalled
    got = {r.image_id: r for r in digits.hopfield_recall(spark, small).collect()}
    assert len(got) == len(rows) > 0
    for r in rows:
        state, status, steps = recall(np.array(r.pixels))
        mine = got[r.image_id]
        assert (mine.status, mine.steps) == (status, steps) and (np.array(mine.pixels) == (state > 0)).all()


def test_accuracy_of_whole_and_cropped_images(spark, small, recalled):
    _, _, accuracy = recalled

    def crop(pixels):
        image = pixels.reshape(28, 28).copy()
        image[:, 21:] = False
        return image.ravel()
    for job, want in ((digits.hopfield_digit_accuracy, accuracy()), (digits.crop_recall_accuracy, accuracy(crop))):
        assert {r.split: (r.n, r.n_correct) for r in job(spark, small).collect()} == want


def test_states_are_updated_in_bounded_pieces():
    whole = pa.RecordBatch.from_pydict({"image_id": list(range(1000))})
    pieces = list(hopfield._pieces([whole, whole.slice(0, 0), whole.slice(990)]))
    assert max(p.num_rows for p in pieces) <= hopfield.STATE_ROWS
    assert pa.Table.from_batches(pieces)["image_id"].to_pylist() == [*range(1000), *range(990, 1000)]
