"""Quality grades of texts by ordinal regression on hashed words.

Ratings have an order, so one score per text is learned with a threshold between each pair of
neighbouring grades: P(grade <= j) = sigmoid(threshold_j - score). All grades share the weights of the
words; the expected grade ranks texts, and the probability of at least a given grade selects them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessel.llm.tables import sample_texts
from tessel.llm.words import find_words, mix, range_hashes, slices

BUCKETS = 1 << 18
#: Signs keep their own shape, letters and digits share one per kind.
_SHAPE = np.arange(256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHAPE[48:58], _SHAPE[65:91], _SHAPE[97:123], _SHAPE[128:] = 1001, 2003, 3005, 3005


def features(texts: pa.Array):
    """Per slice: first row, row and bucket of every distinct feature of the whole texts.

    Features are the words, the shape of their last three bytes, and whether a word repeats the one
    before, each as present or not.
    """
    for part in slices(texts):
        words = find_words(part, lower=True)
        row = np.repeat(np.arange(part.rows), np.diff(words.bounds))
        shape = range_hashes(_SHAPE[part.data], np.maximum(words.ends - 3, words.starts), words.ends) if len(row) else words.hashes
        same = np.flatnonzero((words.hashes[1:] == words.hashes[:-1]) & (row[1:] == row[:-1]))
        hashes = np.concatenate([words.hashes, mix(shape + np.uint64(7)), np.full(len(same), 99, np.uint64)])
        key = np.unique(np.concatenate([row, row, row[same]]) * BUCKETS + (hashes % np.uint64(BUCKETS)).astype(np.int64))
        yield part.first, part.rows, key // BUCKETS, key % BUCKETS


@dataclass
class GradeModel:
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one fewer than grades

    def score(self, n_rows: int, row: np.ndarray, bucket: np.ndarray) -> np.ndarray:
        return np.bincount(row, self.weights[bucket], n_rows)

    def above(self, scores: np.ndarray) -> np.ndarray:
        """For every row the probabilities of grades over 0, over 1 and so on."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -50, 50)))


def fit(row: np.ndarray, bucket: np.ndarray, grades: np.ndarray, n_grades: int, rounds: int = 300, rate: float = 0.05, decay: float = 1e-4) -> GradeModel:
    """Maximum likelihood with Adam on all rows at once; features of fewer than three texts get no weight."""
    n = len(grades)
    known = np.bincount(bucket, minlength=BUCKETS) >= 3
    row, bucket = row[known[bucket]], bucket[known[bucket]]
    share = np.array([(grades <= j).mean() for j in range(n_grades - 1)]).clip(1e-3, 1 - 1e-3)
    first = np.log(share / (1 - share))
    # Thresholds are a start and positive gaps, so their order always holds.
    values = np.concatenate([np.zeros(BUCKETS), first[:1], np.log(np.maximum(np.diff(first), 1e-2))])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    index = np.arange(n)
    for t in range(1, rounds + 1):
        gaps = np.exp(values[BUCKETS + 1:])
        edges = np.concatenate([[-np.inf], values[BUCKETS] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        scores = np.bincount(row, values[bucket], n)
        with np.errstate(over="ignore"):
            below = 1 / (1 + np.exp(-(edges[None, :] - scores[:, None])))
        slope = below * (1 - below)
        low, high = slope[index, grades], slope[index, grades + 1]
        chance = np.maximum(below[index, grades + 1] - below[index, grades], 1e-12)
        by_score = (high - low) / chance / n  # of the negative log-likelihood
        by_edge = np.array([(-(high / chance)[grades == j].sum() + (low / chance)[grades == j + 1].sum()) / n for j in range(n_grades - 1)])
        gradient = np.concatenate([np.bincount(bucket, by_score[row], BUCKETS) + decay * values[:BUCKETS], [by_edge.sum()], np.cumsum(by_edge[::-1])[::-1][1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        values -= rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
    return GradeModel(values[:BUCKETS], values[BUCKETS] + np.concatenate([[0], np.cumsum(np.exp(values[BUCKETS + 1:]))]))


def learn_grades(docs: DataFrame, ratings: DataFrame, grade: Column, n_grades: int, max_rows: int = 12_000, id_column: str = "doc_id",
                 text_column: str = "text") -> GradeModel:
    """Fits the model in one task on at most `max_rows` rated texts, those with the least id hashes.

    `ratings` holds ids and what `grade` needs; only the chosen ids' texts are read from `docs`. Grades
    are whole numbers from 0 to `n_grades` - 1; rows with another grade, or none, or a null text are
    left out. Without any rated text all weights are 0.
    """
    key = F.col(f"`{id_column}`")
    chosen = (
        ratings.select(key.alias("id"), grade.cast("int").alias("grade"), F.xxhash64(key).alias("rank"))
        .where(F.col("grade").between(0, n_grades - 1)).orderBy("rank", "grade").limit(max_rows).drop("rank")
    )

    def train(batches):
        rows, buckets, grades, n = [], [], [], 0
        for batch in batches:
            for first, count, row, bucket in features(batch.column(0)):
                rows.append(row + n), buckets.append(bucket), grades.append(batch.column(1).slice(first, count).to_numpy())
                n += count
        if n:
            model = fit(np.concatenate(rows), np.concatenate(buckets), np.concatenate(grades).astype(np.int64), n_grades)
            used = np.flatnonzero(model.weights)
            yield pa.RecordBatch.from_arrays([pa.array([used]), pa.array([model.weights[used]]), pa.array([model.thresholds])], ["bucket", "weight", "thresholds"])

    found = sample_texts(docs, chosen, id_column, text_column).mapInArrow(train, "bucket array<long>, weight array<double>, thresholds array<double>").first()
    model = GradeModel(np.zeros(BUCKETS), np.zeros(n_grades - 1))
    if found:
        model.weights[found["bucket"]] = found["weight"]
        model.thresholds = np.array(found["thresholds"])
    return model


def grade_texts(docs: DataFrame, model: GradeModel, text_column: str = "text") -> DataFrame:
    """Adds `expected_grade` and `p_top`, the probability of the highest grade, from the whole text.

    A null or empty text has no features and gets the values of score 0. Input columns of these
    names are replaced.
    """
    docs = docs.drop("expected_grade", "p_top")
    at = docs.columns.index(text_column)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for first, count, row, bucket in features(batch.column(at)):
                above = shared.value.above(shared.value.score(count, row, bucket))
                rows = batch.slice(first, count)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(above.sum(1)), pa.array(above[:, -1])], [*batch.schema.names, "expected_grade", "p_top"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("expected_grade", T.DoubleType()), T.StructField("p_top", T.DoubleType())]))
