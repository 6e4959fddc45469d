"""Removes passages of words that occur more than once in a corpus, found by difference-cover anchors.

Hashing every window of every text would shuffle each word position. Instead, short anchors are
hashed only at positions whose remainder modulo a period lies in a difference cover: for any two
places where the same long window starts, some common offset puts an anchor on both. Windows near a
shared anchor, and only those, are then extended to their full length and compared exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessel.llm.tables import tidy
from tessel.llm.words import find_words, mix, slices, window_hashes

#: A perfect difference set: every remainder modulo 21 is a difference of two of its members.
PERIOD = 21
COVER = (3, 6, 7, 12, 14)

PLACES = "key long, doc_id long, position int"


def places(hashes: np.ndarray, ids: np.ndarray, positions: np.ndarray) -> pa.RecordBatch:
    """Rows that tell whether each hash occurs anywhere else.

    A hash that repeats within this batch is settled at once: its rows get keys of their own and their
    positions count down from -1, and a single row without an id stands for them all. However
    frequent a passage is, each batch adds one row to its group.
    """
    _, first, inverse, counts = np.unique(hashes, return_index=True, return_inverse=True, return_counts=True)
    settled = counts[inverse] > 1
    spread = mix(hashes + positions.astype(np.uint64) * np.uint64(2) + mix(ids.astype(np.uint64)))
    witness = first[counts > 1]
    n = len(witness)
    return pa.RecordBatch.from_arrays([
        pa.array(np.concatenate([np.where(settled, spread, hashes), hashes[witness]]).view(np.int64)),
        pa.array(np.concatenate([ids, np.zeros(n, np.int64)]), mask=np.arange(len(ids) + n) >= len(ids)),
        pa.array(np.concatenate([np.where(settled, -1 - positions, positions), np.zeros(n, np.int64)]).astype(np.int32)),
    ], ["key", "doc_id", "position"])


def repeated(rows: DataFrame, name: str) -> DataFrame:
    """Per document the positions whose hash occurs more than once, as an array column `name`."""
    return (
        rows.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("(position < 0 or n > 1) and doc_id is not null")
        .groupBy("doc_id").agg(F.collect_list(F.expr("if(position < 0, -1 - position, position)")).alias(name))
    )


def _spread(part_rows: int, lists: pa.Array, bounds: np.ndarray) -> np.ndarray:
    """Word numbers in a slice for per-row lists of positions."""
    lists = lists.fill_null([]) if lists.null_count else lists
    rows = np.repeat(np.arange(part_rows), lists.value_lengths().to_numpy(zero_copy_only=False))
    return bounds[rows] + lists.flatten().to_numpy(zero_copy_only=False)


def _anchors(window: int):
    cover = np.zeros(PERIOD, bool)
    cover[list(COVER)] = True
    size = window - PERIOD + 1

    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for part in slices(batch.column(1)):
                words = find_words(part)
                counts = np.diff(words.bounds)
                rows = np.repeat(np.arange(part.rows), counts)
                position = np.arange(len(rows)) - words.bounds[rows]
                at = np.flatnonzero(cover[position % PERIOD] & (position + size <= counts[rows]) & (counts[rows] >= window))
                if len(at):
                    yield places(window_hashes(words.hashes, size)[at], ids[part.first + rows[at]], position[at])
    return run


def _near_anchors(window: int, text_at: int, id_at: int):
    def run(batches):
        for batch in batches:
            batch = batch.filter(batch.column(batch.num_columns - 1).is_valid())
            ids = batch.column(id_at).cast(pa.int64()).to_numpy(zero_copy_only=False)
            for part in slices(batch.column(text_at)):
                words = find_words(part)
                anchor = _spread(part.rows, batch.column(batch.num_columns - 1).slice(part.first, part.rows), words.bounds)
                rows = np.repeat(np.arange(part.rows), np.diff(words.bounds))
                step = np.zeros(len(rows) + 1, np.int64)
                np.add.at(step, np.maximum(anchor - PERIOD + 1, words.bounds[rows[anchor]]), 1)
                np.add.at(step, anchor + 1, -1)
                near = np.cumsum(step[:-1]) > 0
                position = np.arange(len(rows)) - words.bounds[rows]
                at = np.flatnonzero(near & (position + window <= np.diff(words.bounds)[rows]))
                if len(at):
                    yield places(window_hashes(words.hashes, window)[at], ids[part.first + rows[at]], position[at])
    return run


def _cut(window: int, names: list[str], text_at: int):
    """Drops the words that a repeated window covers, each with the white space after it."""
    def run(batches):
        for batch in batches:
            texts = batch.column(text_at)
            for part in slices(texts):
                words = find_words(part)
                start = _spread(part.rows, batch.column(len(names)).slice(part.first, part.rows), words.bounds)
                step = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(step, start, 1)
                np.add.at(step, start + window, -1)
                gone = np.cumsum(step[:-1]) > 0
                edge = np.zeros(len(part.data) + 1, np.int64)
                follows = np.append(words.starts[1:], len(part.data))
                last = words.bounds[1:][np.diff(words.bounds) > 0] - 1
                follows[last] = part.bounds[1:][np.diff(words.bounds) > 0]
                np.add.at(edge, words.starts[gone], 1)
                np.add.at(edge, follows[gone], -1)
                keep = np.cumsum(edge[:-1]) == 0
                bounds = np.concatenate([[0], np.cumsum(keep)])[part.bounds]
                cut = pa.Array.from_buffers(pa.large_string(), part.rows, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(part.data[keep])])
                old = texts.slice(part.first, part.rows)
                cut = pc.if_else(old.is_valid(), cut.cast(old.type), None)
                total = np.concatenate([[0], np.cumsum(gone)])
                columns = [batch.column(i).slice(part.first, part.rows) for i in range(len(names))]
                columns[text_at] = cut
                yield pa.RecordBatch.from_arrays(
                    columns + [pa.array(np.diff(words.bounds)), pa.array(total[words.bounds[1:]] - total[words.bounds[:-1]])],
                    names + ["n_words", "n_removed"])
    return run


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 35) -> DataFrame:
    """Removes every word that lies in a run of `window` words which also starts somewhere else.

    All copies go, the first one included, also within one document; runs are judged on the input.
    Returns the input's columns with the text cut, plus `n_words` (words before) and `n_removed`;
    input columns of these names are replaced. The white space between the words that stay is
    kept. Texts with fewer words than `window` are unchanged, a null text stays null with 0 words.
    A repeated row counts as another occurrence, so both copies lose their text. Ids must be
    integers that name one text each; a row without an id is compared with nothing and unchanged.
    """
    if window < PERIOD + 1:
        raise ValueError(f"window must be over {PERIOD} words")
    docs = docs.drop("n_words", "n_removed")
    names = docs.columns
    # Both joins are outer and carry all columns, so that they read the same exchange of the texts.
    placed = docs.repartition(id_column)
    at = names.index(text_column), names.index(id_column)
    texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.col(f"`{text_column}`").alias("text")).where("doc_id is not null")
    anchors = repeated(texts.mapInArrow(tidy(_anchors(window)), PLACES), "anchors").withColumnRenamed("doc_id", "anchored_id")
    near = placed.join(anchors, placed[id_column] == anchors["anchored_id"], "left").select(*[placed[f"`{c}`"] for c in names], "anchors")
    starts = repeated(near.mapInArrow(tidy(_near_anchors(window, *at)), PLACES), "repeated_starts").withColumnRenamed("doc_id", "started_id")
    joined = placed.join(starts, placed[id_column] == starts["started_id"], "left").select(*[placed[f"`{c}`"] for c in names], "repeated_starts")
    schema = T.StructType([*docs.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return joined.mapInArrow(tidy(_cut(window, names, names.index(text_column))), schema)
