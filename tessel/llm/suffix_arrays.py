"""Removes byte strings that occurred earlier in a corpus, with suffix arrays over shards of contexts.

1. In every stretch of `length` bytes the place with the least hash of `length` / 3 bytes is an anchor.
   Equal stretches choose the same place, so two copies of a string always share an anchor.
2. Around each anchor that occurs twice or more lies the context that strings with this anchor can
   reach. Of contexts that are equal throughout, all but the earliest go at once.
3. Where an anchor has several contexts, these are dealt by anchor into shards. Each shard sorts its
   suffixes (Larsson and Sadakane's refinement), finds how much neighbours have in common (Kasai et
   al.) and keeps the earliest of each string. An anchor with more contexts than a shard holds spans
   several, and these are merged by binary search in each other's sorted strings.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessel.llm.passage_dedup import PLACES, places, repeated
from tessel.llm.tables import tidy
from tessel.llm.words import _BYTE, mix, range_hashes, slices

SHARD_BYTES = 1 << 20
CONTEXTS = "key long, context long, settled boolean, doc_id long, start int, stop int"
CONTENTS = "key long, doc_id long, start int, bytes binary"
SPANS = "doc_id long, start int, stop int"


def suffix_order(data: np.ndarray) -> np.ndarray:
    """The suffix array of some bytes; where one suffix begins another, the shorter comes first.

    Suffixes are sorted by seven bytes first. Then groups that are still equal, and only those, are
    sorted by the rank of the suffix that follows what is known to be equal, which doubles it.
    """
    n = len(data)
    padded = np.concatenate([data.astype(np.uint64) + np.uint64(1), np.zeros(7, np.uint64)])
    head = np.zeros(n, np.uint64)
    for k in range(7):  # nine bits each, as the end of the data is a value of its own
        head = (head << np.uint64(9)) | padded[k:n + k]
    order = np.argsort(head)
    new = np.ones(n, bool)
    new[1:] = head[order[1:]] != head[order[:-1]]
    rank = np.zeros(n, np.int64)
    known = 7
    while True:
        first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        rank[order] = first
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            return order
        part = order[tied]
        group, following = rank[part], np.where(part + known < n, rank[np.minimum(part + known, n - 1)], -1)
        by = np.argsort(group * (n + 1) + following + 1)
        order[tied] = part[by]
        group, following = group[by], following[by]
        new[tied] = np.concatenate([[True], (group[1:] != group[:-1]) | (following[1:] != following[:-1])])
        known *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int, lanes: int = 4096) -> np.ndarray:
    """How many bytes, up to `most`, each suffix shares with the one before it in `order`.

    In text order the value falls by at most one from a suffix to the next, so comparing goes on where
    it stopped. Many stretches of the text are worked on side by side.
    """
    n = len(data)
    before = np.full(n + 1, -1, np.int64)
    before[order[1:]] = order[:-1]
    shared = np.zeros(n, np.int64)
    edges = np.linspace(0, n, min(lanes, n) + 1).astype(np.int64)
    at, stop, same = edges[:-1].copy(), edges[1:], np.zeros(len(edges) - 1, np.int64)
    while len(at):
        other = before[at]
        inside = (other >= 0) & (same < most) & (np.maximum(at, other) + same < n)
        more = inside & (data[np.minimum(at + same, n - 1)] == data[np.minimum(other + same, n - 1)])
        shared[at[~more]] = same[~more]
        same = np.where(more, same + 1, np.maximum(same - 1, 0))
        at = at + ~more
        if (at >= stop).any():
            open_lanes = at < stop
            at, stop, same = at[open_lanes], stop[open_lanes], same[open_lanes]
    return shared[order]


class Shard:
    """The strings of `length` bytes in a set of contexts; `late` are those with an earlier equal."""

    def __init__(self, contexts: list[bytes], docs: np.ndarray, starts: np.ndarray, length: int):
        self.length = length
        self.data = np.frombuffer(b"".join(contexts), np.uint8)
        sizes = np.array([len(c) for c in contexts])
        offset = np.arange(len(self.data)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        order = suffix_order(self.data)
        shared = common_prefixes(self.data, order, length)
        doc, start = np.repeat(docs, sizes), np.repeat(starts, sizes) + offset
        whole = (np.repeat(sizes, sizes) - offset >= length)[order]
        # A run of suffixes that share `length` bytes is one string; suffixes cut short stand apart.
        string = np.cumsum(shared < length)[whole]
        at = order[whole]
        by = np.lexsort((start[at], doc[at], string))
        at, string = at[by], string[by]
        first = np.ones(len(at), bool)
        first[1:] = string[1:] != string[:-1]
        earliest = at[np.maximum.accumulate(np.where(first, np.arange(len(at)), 0))] if len(at) else at
        later = (doc[at] != doc[earliest]) | (start[at] != start[earliest])
        self.late = [(doc[at[later]], start[at[later]])]
        self.at, self.doc, self.start = at[first], doc[at[first]], start[at[first]]

    def strings(self) -> np.ndarray:
        return self.data[self.at[:, None] + np.arange(self.length)].view(f"S{self.length}").ravel()

    def merge(self, other: Shard) -> None:
        """Finds the strings of both shards by binary search; only the earlier occurrence stays."""
        mine, theirs = self.strings(), other.strings()
        where = np.minimum(np.searchsorted(theirs, mine), len(theirs) - 1)
        own = np.flatnonzero(theirs[where] == mine)
        where = where[own]
        after = (self.doc[own] > other.doc[where]) | ((self.doc[own] == other.doc[where]) & (self.start[own] > other.start[where]))
        before = (self.doc[own] < other.doc[where]) | ((self.doc[own] == other.doc[where]) & (self.start[own] < other.start[where]))
        self.late.append((self.doc[own[after]], self.start[own[after]]))
        self.late.append((other.doc[where[before]], other.start[where[before]]))


def least_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """For every run of `width` hashes the place of the least, the leftmost if several are equal."""
    value, place, size = hashes, np.arange(len(hashes), dtype=np.int32), 1
    while size < width:
        step = min(size, width - size)
        less = value[step:] < value[:-step]
        value, place = np.where(less, value[step:], value[:-step]), np.where(less, place[step:], place[:-step])
        size += step
    return place


def _anchor_hashes(part, length: int) -> np.ndarray:
    starts = np.arange(max(0, len(part.data) - length // 3 + 1))
    return range_hashes(_BYTE[part.data], starts, starts + length // 3)


def _anchors(length: int):
    def run(batches):
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for part in slices(batch.column(1), 1 << 20):
                if len(part.data) < length:
                    continue
                hashes = _anchor_hashes(part, length)
                place = least_places((hashes >> np.uint64(32)).astype(np.uint32), length - length // 3 + 1)
                row = np.repeat(np.arange(part.rows), np.diff(part.bounds))
                fits = np.arange(len(place)) + length <= part.bounds[1:][row[:len(place)]]
                chosen = np.zeros(len(hashes), bool)
                chosen[place[fits]] = True
                at = np.flatnonzero(chosen)
                if len(at):
                    yield places(hashes[at], ids[part.first + row[at]], at - part.bounds[row[at]])
    return run


def _contexts(length: int):
    """The context of every repeated anchor; equal ones in a slice stand behind their earliest."""
    third = length // 3

    def run(batches):
        for batch in batches:
            batch = batch.filter(batch.column(2).is_valid())
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for part in slices(batch.column(1), 1 << 20):
                lists = batch.column(2).slice(part.first, part.rows)
                row = np.repeat(np.arange(part.rows), lists.value_lengths().to_numpy(zero_copy_only=False))
                at = part.bounds[row] + lists.flatten().to_numpy(zero_copy_only=False)
                start, stop = np.maximum(at - (length - third), part.bounds[row]), np.minimum(at + length, part.bounds[row + 1])
                values = _BYTE[part.data]
                key = range_hashes(values, at, at + third)
                context = mix(range_hashes(values, start, stop) + (at - start).astype(np.uint64))
                doc = ids[part.first + row]
                order = np.lexsort((at, doc, context, key))
                new = np.ones(len(at), bool)
                new[1:] = (key[order[1:]] != key[order[:-1]]) | (context[order[1:]] != context[order[:-1]])
                earliest = order[np.maximum.accumulate(np.where(new, np.arange(len(at)), 0))] if len(at) else order
                settled = np.zeros(len(at), bool)
                settled[order] = (doc[order] != doc[earliest]) | (start[order] - part.bounds[row[order]] != start[earliest] - part.bounds[row[earliest]])
                spread = mix(context + at.astype(np.uint64) + mix(doc.astype(np.uint64)))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.where(settled, spread, key).view(np.int64)), pa.array(context.view(np.int64)), pa.array(settled), pa.array(doc),
                    pa.array((start - part.bounds[row]).astype(np.int32)), pa.array((stop - part.bounds[row]).astype(np.int32)),
                ], ["key", "context", "settled", "doc_id", "start", "stop"])
    return run


def _contents(batches):
    """The bytes of the contexts that have to be compared."""
    for batch in batches:
        batch = batch.filter(batch.column(2).is_valid())
        for part in slices(batch.column(1)):
            lists = batch.column(2).slice(part.first, part.rows)
            row = np.repeat(np.arange(part.rows), lists.value_lengths().to_numpy(zero_copy_only=False))
            key, start, stop = (lists.flatten().field(i) for i in range(3))
            begin = part.bounds[row] + start.to_numpy()
            sizes = stop.to_numpy().astype(np.int64) - start.to_numpy()
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            source = np.repeat(begin - bounds[:-1], sizes) + np.arange(bounds[-1])
            content = pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer(bounds.astype(np.int32)), pa.py_buffer(part.data[source])])
            yield pa.RecordBatch.from_arrays([key, batch.column(0).take(pa.array(part.first + row)), start, content], ["key", "doc_id", "start", "bytes"])


def _spans(doc, start, stop) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc, pa.int64()), pa.array(np.asarray(start, np.int32)), pa.array(np.asarray(stop, np.int32))], ["doc_id", "start", "stop"])


def _runs(doc: np.ndarray, start: np.ndarray, length: int) -> pa.RecordBatch:
    """The spans of strings of `length` bytes; strings that start one after the other make one span."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.ones(len(doc) + 1, bool)
    new[1:-1] = (doc[1:] != doc[:-1]) | (start[1:] > start[:-1] + 1)
    return _spans(doc[new[:-1]], start[new[:-1]], start[new[1:]] + length)


def _compare(length: int):
    """The strings to remove from different contexts of the same anchors, given in the order of keys."""
    def run(batches):
        waiting, size = [], 0  # rows of the shard being filled
        spanning = []  # finished shards that hold the key which the next row may go on with

        def finish(next_key):
            nonlocal waiting, size, spanning
            keys, contexts, docs, starts = zip(*waiting)
            shard = Shard(list(contexts), np.array(docs), np.array(starts), length)
            for earlier in spanning:
                shard.merge(earlier)
            if next_key != keys[-1]:
                spanning = []
            else:
                spanning = [*spanning, shard] if keys[0] == keys[-1] else [shard]
            waiting, size = [], 0
            late, shard.late = shard.late, []
            doc, start = (np.concatenate(part) for part in zip(*late))
            if len(doc):
                yield _runs(doc, start, length)

        for batch in batches:
            for key, doc, start, content in zip(*(column.to_pylist() for column in batch.columns)):
                if size >= SHARD_BYTES:
                    yield from finish(key)
                waiting.append((key, content, doc, start))
                size += len(content)
        if waiting:
            yield from finish(None)
    return run


def _cut(batches):
    for batch in batches:
        ids, texts, spans = batch.columns
        kept, measures = [], []
        for text, found in zip(texts.cast(pa.large_string()).fill_null(""), spans):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            step = np.zeros(len(data) + 1, np.int64)
            if found.is_valid:
                np.add.at(step, found.values.field(0).to_numpy(), 1)
                np.add.at(step, found.values.field(1).to_numpy(), -1)
            stay = np.cumsum(step[:-1]) == 0
            kept.append(data[stay].tobytes())
            measures.append((len(data), len(data) - int(stay.sum()), int((~stay[:1]).sum() + (stay[:-1] & ~stay[1:]).sum())))
        yield pa.RecordBatch.from_arrays([ids, pa.array(kept, pa.binary()), *(pa.array(m, pa.int64()) for m in zip(*measures))],
                                         ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_earlier_strings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", length: int = 100) -> DataFrame:
    """Removes every byte that lies in a string of `length` bytes which also starts earlier.

    Earlier means in a text with a smaller id, or before in the same text; strings are judged on the
    input. Returns one row per input row: `doc_id`, `kept` (the bytes that stay, which may cut a
    character), `n_bytes`, `n_removed` and `n_spans` (maximal runs removed). A null text counts as
    empty, texts under `length` bytes are whole. Ids must be integers that name one text each: a
    repeated row is the same place and not a copy, and a row without an id is compared with nothing.
    """
    placed = docs.select(F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.col(f"`{text_column}`").alias("text"))
    anchors = repeated(placed.where("doc_id is not null").mapInArrow(tidy(_anchors(length)), PLACES), "anchors")
    texts = placed.repartition("doc_id")  # all joins are outer, so that they read this one exchange
    rows = texts.join(anchors, "doc_id", "left").select("doc_id", "text", "anchors").mapInArrow(tidy(_contexts(length)), CONTEXTS).repartition("key")
    alike = Window.partitionBy("key", "context").orderBy("doc_id", "start")
    kinds = F.count_if((F.col("nth") == 1) & ~F.col("settled")).over(Window.partitionBy("key"))
    judged = rows.withColumn("nth", F.rank().over(alike)).withColumn("kinds", kinds)
    late = judged.where("settled or nth > 1").select("doc_id", "start", "stop")
    differing = judged.where("not settled and nth = 1 and kinds > 1").groupBy("doc_id").agg(F.collect_list(F.struct("key", "start", "stop")).alias("contexts"))
    contents = texts.join(differing, "doc_id", "left").select("doc_id", "text", "contexts").mapInArrow(tidy(_contents), CONTENTS)
    compared = contents.repartition("key").sortWithinPartitions("key").mapInArrow(tidy(_compare(length)), SPANS)
    spans = late.unionAll(compared).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        tidy(_cut), "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
