"""Ranked word search: the best texts for each query, without scoring them all.

Every text leaves one narrow row with the query terms that it holds. These rows are gathered into
shards, and a shard has a posting list per term with the impact of the term on each text. A sparse
table over the lists answers which text in any interval has the greatest impact. Summed over a query's
terms, these answers bound every text of an interval, so the search always opens the most promising
intervals: it scores the text with the greatest single impact in full, splits the interval there, and
stops when no bound reaches the k-th best score.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessel.llm.tables import pin
from tessel.llm.words import find_words, slices

#: Distinct query terms that are sent to all tasks at once; more queries are taken in blocks.
BLOCK_TERMS = 1_000_000
#: Texts in a shard, which bounds its posting lists.
SHARD_TEXTS = 16_384
#: Intervals that are opened together.
OPEN = 64

#: Terms are runs of ASCII letters, digits and everything beyond ASCII.
GAP = np.ones(256, bool)
GAP[48:58] = GAP[65:91] = GAP[97:123] = GAP[128:] = False


def terms_of(texts: pa.Array):
    """Per slice of rows: its first row, the terms of every row as hashes, and their bounds by row."""
    for part in slices(texts):
        words = find_words(part, lower=True, gap=GAP)
        yield part.first, words.hashes, words.bounds


def _held_terms(known):
    """For every text its number of terms and, for those among the sorted `known` hashes, their counts."""
    def run(batches):
        for batch in batches:
            for first, hashes, bounds in terms_of(batch.column(1)):
                rows = len(bounds) - 1
                at = np.minimum(np.searchsorted(known.value, hashes), max(len(known.value) - 1, 0))
                held = np.flatnonzero(known.value[at] == hashes) if len(known.value) else at[:0]
                row = np.searchsorted(bounds, held, "right") - 1
                key, count = np.unique(row * len(known.value) + at[held], return_counts=True)
                edges = pa.array(np.searchsorted(key, np.arange(rows + 1) * len(known.value)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(edges, pa.array(v.astype(np.int32))) for v in (key % max(len(known.value), 1), count)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, rows), pa.array(np.diff(bounds)), *lists], ["doc_id", "n_terms", "terms", "counts"])
    return run


class Postings:
    """Posting lists of a shard's texts, one after the other, with a sparse table for their maxima."""

    def __init__(self, n_texts: int, term: np.ndarray, text: np.ndarray, impact: np.ndarray):
        order = np.lexsort((text, term))
        self.n, self.impact = n_texts, impact[order]
        self.keys = term[order].astype(np.int64) * n_texts + text[order]
        self.text = text[order]
        # best[j][i] is the place of the greatest impact, the leftmost if equal, among 2**j places from i on.
        self.best = [np.arange(len(order), dtype=np.int32)]
        longest = int(np.bincount(term).max()) if len(term) else 1
        while 2 ** len(self.best) <= longest:
            half, last = 2 ** (len(self.best) - 1), self.best[-1]
            left, right = last[:-half], last[half:]
            self.best.append(np.where(self.impact[right] > self.impact[left], right, left))
        # All levels in one array, so that a lookup works for intervals of any length at once.
        self.offset = np.cumsum([0] + [len(level) for level in self.best[:-1]])
        self.best = np.concatenate(self.best)

    def greatest(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Greatest impact and its place in every range low:high of places; 0 and -1 where it is empty."""
        size = high - low
        filled = size > 0
        level = np.frexp(np.maximum(size, 1))[1] - 1
        start = self.offset[level] + low
        if not len(self.best):
            return np.zeros(size.shape, np.int64), np.full(size.shape, -1)
        left = self.best[np.where(filled, start, 0)]
        right = self.best[np.where(filled, start + size - (1 << level), 0)]
        place = np.where(self.impact[right] > self.impact[left], right, left)
        return np.where(filled, self.impact[place], 0), np.where(filled, place, -1)

    def search(self, terms: np.ndarray, k: int) -> list[tuple[int, int]]:
        """The k best (score, text) for a query, equal scores by ascending text; scores are over 0."""
        low, high = (np.searchsorted(self.keys, (terms + i) * self.n)[None, :] for i in (0, 1))
        terms = terms[low[0] < high[0]]
        low, high = low[:, low[0] < high[0]], high[:, low[0] < high[0]]
        first = np.zeros(1, np.int64)  # the leftmost text of each interval
        top: list[tuple[int, int]] = []  # a heap of (score, -text), the worst on top
        impact, place = self.greatest(low, high)
        bound = impact.sum(1)
        while len(bound):
            if len(top) == k:
                able = (bound > top[0][0]) | ((bound == top[0][0]) & (first < -top[0][1]))
            else:
                able = bound > 0
            order = np.flatnonzero(able)
            order = order[np.lexsort((first[order], -bound[order]))]
            now, later = order[:OPEN], order[OPEN:]
            if not len(now):
                break
            rows = np.arange(len(now))
            middle = self.text[place[now, impact[now].argmax(1)]]
            at = np.searchsorted(self.keys, terms[None, :] * self.n + middle[:, None])
            held = (at < high[now]) & (self.text[np.minimum(at, len(self.text) - 1)] == middle[:, None])
            scores = np.where(held, self.impact[np.minimum(at, len(self.text) - 1)], 0).sum(1)
            for score, text in zip(scores[rows].tolist(), middle.tolist()):
                if len(top) < k:
                    heapq.heappush(top, (score, -text))
                elif (score, -text) > top[0]:
                    heapq.heapreplace(top, (score, -text))
            new_low, new_high = np.concatenate([low[now], at + held]), np.concatenate([at, high[now]])
            new_impact, new_place = self.greatest(new_low, new_high)
            low, high = np.concatenate([new_low, low[later]]), np.concatenate([new_high, high[later]])
            first = np.concatenate([first[now], middle + 1, first[later]])
            impact, place = np.concatenate([new_impact, impact[later]]), np.concatenate([new_place, place[later]])
            bound = impact.sum(1)
        return sorted(((score, -text) for score, text in top), key=lambda found: (-found[0], found[1]))


def _impacts(weight: np.ndarray, count: np.ndarray, n_terms: np.ndarray, n_texts: int, all_terms: int) -> np.ndarray:
    """What an occurrence count adds to a text's score: it levels off, later in longer texts."""
    length = 100 - 90 + (90 * n_terms * n_texts) // all_terms
    return weight * ((1_000_000_000 * count) // (1000 * count + 8 * length))


def _search_shards(model, k: int):
    """The k best texts of every shard for every query; a shard is a run of a partition's rows."""
    def finish(waiting: pa.Table) -> pa.RecordBatch | None:
        queries, weights, n_texts, all_terms = model.value
        shard = waiting.sort_by("doc_id").combine_chunks()
        lists = shard["terms"].combine_chunks()
        text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        term, count = lists.flatten().to_numpy(), shard["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        postings = Postings(len(lists), term, text, _impacts(weights[term], count, shard["n_terms"].to_numpy()[text], n_texts, all_terms))
        found = [(i, text, score) for i, terms in enumerate(queries) for score, text in postings.search(terms, k)]
        if found:
            query, text, score = map(np.array, zip(*found))
            return pa.RecordBatch.from_arrays([pa.array(query), shard["doc_id"].combine_chunks().take(pa.array(text)), pa.array(score)], ["query", "doc_id", "score"])

    def run(batches):
        waiting, size = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, SHARD_TEXTS):
                part = batch.slice(start, SHARD_TEXTS)
                if size + part.num_rows > SHARD_TEXTS:
                    if found := finish(pa.Table.from_batches(waiting)):
                        yield found
                    waiting, size = [], 0
                waiting.append(part)
                size += part.num_rows
        if waiting and (found := finish(pa.Table.from_batches(waiting))):
            yield found
    return run


def _query_terms(batches):
    for batch in batches:
        for first, hashes, bounds in terms_of(batch.column(1)):
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(lists)), lists], ["item_id", "terms"])


def search_texts(docs: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id", text_column: str = "text",
                 query_column: str = "item_id", query_text_column: str = "text") -> DataFrame:
    """The k best texts of `docs` for each row of `queries`: `item_id`, `rank` from 1, `doc_id`, `score`.

    A term is a run of letters, digits and non-ASCII characters, A-Z as lower case. Rare terms weigh
    more, repeats within a text ever less, and long texts need more of them; all scores are whole
    numbers. Equal scores go by ascending id. Only texts that share a term are returned, so a query
    may have fewer than k rows, or none if its text is null or has no term. Queries with one id count
    as one query with the terms of all. A null or empty text of `docs` has no terms; a text without
    an id takes no part; repeated rows are ranked one after the other. Other columns are not read.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.col(f"`{text_column}`").alias("text")).where("doc_id is not null")
    items = queries.select(F.col(f"`{query_column}`").alias("item_id"), F.col(f"`{query_text_column}`").alias("text"))
    asked = pin(items.mapInArrow(_query_terms, f"item_id {items.schema['item_id'].dataType.simpleString()}, terms array<long>")
                .select("item_id", F.explode(F.array_distinct("terms")).alias("term")).distinct())
    n_blocks = max(1, -(-asked.count() // BLOCK_TERMS))
    found = None
    for number in range(n_blocks):
        block = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == number).toPandas()
        known = np.unique(block["term"].to_numpy(np.int64).view(np.uint64))
        part = _search_block(texts, block, known, k)
        names = spark.createDataFrame([(i, item) for i, item in enumerate(block["item_id"].drop_duplicates().tolist())],
                                      f"query long, item_id {asked.schema['item_id'].dataType.simpleString()}")
        part = part.join(F.broadcast(names), "query").select("item_id", "doc_id", "score")
        found = part if found is None else found.unionAll(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _search_block(texts: DataFrame, block, known: np.ndarray, k: int) -> DataFrame:
    context = texts.sparkSession.sparkContext
    held = pin(texts.mapInArrow(_held_terms(context.broadcast(known)), "doc_id long, n_terms long, terms array<int>, counts array<int>"))
    n_texts, all_terms = held.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    often = np.zeros(len(known), np.int64)
    for term, n in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # a row per query term
        often[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * n_texts + 2) / (2 * n + 1))) for n in often.tolist()], np.int64)
    numbers = np.searchsorted(known, block["term"].to_numpy(np.int64).view(np.uint64))
    queries = [numbers[rows] for rows in block.groupby(block["item_id"].factorize()[0]).indices.values()]
    model = context.broadcast((queries, weights, n_texts, max(all_terms, 1)))
    return held.where("size(terms) > 0").mapInArrow(_search_shards(model, k), "query long, doc_id long, score long")
