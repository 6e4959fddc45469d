"""Language identification with hyperdimensional letter profiles.

Each letter has a fixed random vector of +1 and -1. A run of three letters is the product of their
vectors, the first two rotated by two and one places so that order counts; a text is the sum of its
runs, and a language the sum of its texts. A text gets the language whose profile has the greatest
cosine with its own vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessel.llm.words import slices

DIMENSIONS = 1024
#: Letters whose lower-case code points are equal modulo this share a vector; 0 stands for a gap.
LETTERS = 4095
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point the number of its lower-case letter, or 0 if it is no letter."""
    return np.array([1 + ord(c.lower()[0]) % LETTERS if (c := chr(i)).isalpha() else 0 for i in range(0x110000)], np.uint16)


@cache
def _vectors() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    plain = np.random.default_rng(11).integers(0, 2, (LETTERS + 1, DIMENSIONS), np.int8) * np.int8(2) - np.int8(1)
    return np.roll(plain, 2, axis=1), np.roll(plain, 1, axis=1), plain


def _runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice: first row, which rows have a letter, and the distinct letter runs by row with counts."""
    for part in slices(texts):
        codes = np.frombuffer(part.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), "<u4")
        starts = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])[part.bounds]
        letter = _letters()[codes]
        row = np.repeat(np.arange(part.rows), np.diff(starts))
        lettered = np.bincount(row[letter > 0], minlength=part.rows) > 0
        keep = np.ones(len(letter), bool)
        keep[1:] = (letter[1:] > 0) | (letter[:-1] > 0)
        letter, row = letter[keep].astype(np.uint64), row[keep].astype(np.uint64)
        key = (row[:-2] << np.uint64(36)) | (letter[:-2] << np.uint64(24)) | (letter[1:-1] << np.uint64(12)) | letter[2:]
        key, count = np.unique(key[(row[:-2] == row[2:]) & (letter[1:-1] > 0)], return_counts=True)
        yield part.first, lettered, (key >> np.uint64(36)).astype(np.int64), (key & np.uint64((1 << 36) - 1)).astype(np.int64), count


def _bundle(runs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weighted sum of the vectors of letter runs."""
    first, second, third = _vectors()
    total = np.zeros(DIMENSIONS, np.float32)
    for i in range(0, len(runs), 2048):
        part = runs[i:i + 2048]
        bound = first[part >> 24] * second[(part >> 12) & 4095] * third[part & 4095]
        total += weights[i:i + 2048].astype(np.float32) @ bound.astype(np.float32)
    return total


def _partial_profiles(batches):
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        names = batch.column(1).to_pylist()
        for first, lettered, row, runs, count in _runs(batch.column(0)):
            share = count / np.bincount(row, count, minlength=len(lettered))[row]
            own = np.array(names[first:first + len(lettered)], dtype=object)[row]
            for name in set(own):
                found, where = np.unique(runs[own == name], return_inverse=True)
                sums[name] = sums.get(name, 0) + _bundle(found, np.bincount(where, share[own == name]))
    if sums:
        yield pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.array([v.astype(float) for v in sums.values()], pa.list_(pa.float64()))], ["lang", "profile"])


@dataclass
class Profiles:
    names: list[str]
    vectors: np.ndarray  # one unit vector per language


def learn(docs: DataFrame, text_column: str = "text", language_column: str = "lang") -> Profiles:
    """Sums the texts of every language, each text with equal weight.

    Rows without a text, a letter or a language teach nothing. The result has one vector per
    language, so its size does not depend on the number of rows.
    """
    texts = docs.select(F.col(f"`{text_column}`").alias("text"), F.col(f"`{language_column}`").alias("lang")).where("text is not null and lang is not null")
    sums = (
        texts.mapInArrow(_partial_profiles, "lang string, profile array<double>")
        .select("lang", F.posexplode("profile").alias("at", "value")).groupBy("lang", "at").agg(F.sum("value").alias("value"))
        .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "value"))).alias("profile"))
        .select("lang", "profile.value").orderBy("lang").collect()
    )
    vectors = np.array([row[1] for row in sums], np.float32).reshape(len(sums), DIMENSIONS)
    return Profiles([row[0] for row in sums], vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9))


def identify(docs: DataFrame, profiles: Profiles, text_column: str = "text") -> DataFrame:
    """Adds `lang_pred` and `score`, the cosine with its profile, from 0 to 1, judged on the whole text.

    A null text, one without letters, or any text when nothing was learned is `und` with score 0.
    Ties go to the first language by name. Input columns of these names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    at = docs.columns.index(text_column)

    def run(batches):
        for batch in batches:
            for first, lettered, row, runs, count in _runs(batch.column(at)):
                bounds = np.searchsorted(row, np.arange(len(lettered) + 1))
                names, scores = [], np.zeros(len(lettered))
                for i, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
                    if not lettered[i] or not profiles.names:
                        names.append(UNKNOWN)
                        continue
                    own = _bundle(runs[a:b], count[a:b])
                    cosine = profiles.vectors @ own / max(float(np.linalg.norm(own)), 1e-9)
                    best = int(np.argmax(cosine))
                    names.append(profiles.names[best])
                    scores[i] = min(max(float(cosine[best]), 0.0), 1.0)
                rows = batch.slice(first, len(lettered))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(names, pa.string()), pa.array(scores)], [*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
