"""Exact Jaccard self-join of documents on word n-grams with a prefix tree.

Steps, each a Spark job over all documents:

1. Every text becomes a set of n-gram hashes; equal sets form one class.
2. A class can only have a partner if at least `similarity` of its n-grams occur in another class.
   A fixed share of the hash range is counted over all classes, which already rules out most.
3. The n-grams of the remaining classes are ordered from rare to frequent. Two sets that are similar
   enough share an n-gram in the leading part of that order, so classes without one in common can
   not link, and the others fall into small candidate clusters.
4. Each cluster's ordered sets go into a prefix tree. A set walks down the tree once, so sets that
   start alike share the work, and a subtree is dropped when the remaining lengths can no longer
   reach the similarity. Large clusters are cut into blocks and every pair of blocks is one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessel.llm.components import components
from tessel.llm.tables import give_back_memory, pin, tidy
from tessel.llm.words import find_words, mix, slices, window_hashes

#: Share of the hash range that step 2 counts.
COUNTED = 0.375
#: N-grams of one block of a candidate cluster; two blocks meet in a task.
BLOCK = 250_000


def ngram_sets(texts: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per slice of rows: first row, sorted distinct n-gram hashes, their bounds by row, set keys.

    A text with fewer words than `size` has its whole word sequence as its only n-gram. The key is
    a hash of the set, and 0 for a text without words.
    """
    for part in slices(texts):
        words = find_words(part, lower=True)
        counts = np.diff(words.bounds)
        grams = np.maximum(counts - size + 1, np.minimum(counts, 1))
        rows = np.repeat(np.arange(part.rows), grams)
        first = np.cumsum(grams) - grams
        at = words.bounds[:-1][rows] + np.arange(len(rows)) - first[rows]
        hashes = np.zeros(len(rows), np.uint64)
        long = counts[rows] >= size
        if long.any():
            hashes[long] = window_hashes(words.hashes, size)[at[long]]
        for i in np.flatnonzero(~long):
            n = int(counts[rows[i]])
            hashes[i] = window_hashes(words.hashes[at[i]:at[i] + n], n)[0] + np.uint64(n)
        order = np.lexsort((hashes, rows))
        hashes, rows = hashes[order], rows[order]
        new = np.ones(len(rows), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        hashes, rows = hashes[new], rows[new]
        bounds = np.searchsorted(rows, np.arange(part.rows + 1))
        total = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(mix(hashes), out=total[1:])
        keys = mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64))
        keys[np.diff(bounds) == 0] = 0
        yield part.first, hashes, bounds, keys


def _set_keys(size: int):
    def run(batches):
        for batch in batches:
            for first, _, bounds, keys in ngram_sets(batch.column(1), size):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(keys)), pa.array(np.diff(bounds)), pa.array(keys.view(np.int64))],
                    ["doc_id", "n_grams", "set_key"])
    return run


def _counted_grams(size: int):
    def run(batches):
        limit = np.uint64(int(COUNTED * 2**64))
        for batch in batches:
            for _, hashes, bounds, keys in ngram_sets(batch.column(0), size):
                owners = np.repeat(keys, np.diff(bounds))[hashes < limit]
                grams = hashes[hashes < limit]
                order = np.lexsort((owners, grams))
                grams, owners = grams[order], owners[order]
                # The least and the greatest owner show whether there are several, so a frequent
                # n-gram leaves with two rows per slice.
                edge = np.ones(len(grams) + 1, bool)
                edge[1:-1] = grams[1:] != grams[:-1]
                least = owners[np.maximum.accumulate(np.where(edge[:-1], np.arange(len(grams)), 0))]
                keep = edge[:-1] | (edge[1:] & (owners != least))
                # In the order of owners, which packs better than the order of hashes.
                keep = np.flatnonzero(keep)[np.argsort(owners[keep], kind="stable")]
                yield pa.RecordBatch.from_arrays([pa.array(grams[keep].view(np.int64)), pa.array(owners[keep].view(np.int64))], ["gram", "set_key"])
    return run


def _whole_sets(size: int):
    def run(batches):
        for batch in batches:
            for _, hashes, bounds, keys in ngram_sets(batch.column(0), size):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))],
                    ["set_key", "grams"])
    return run


class PrefixTree:
    """Ordered sets in a path-compressed tree: sets with the same leading items share its nodes.

    `sets` holds different sets of item numbers, each in ascending order. A node keeps a run of
    items, how many items can follow it at most, and the size of the smallest set in its subtree.
    """

    def __init__(self, sets: list[np.ndarray]):
        order = sorted(range(len(sets)), key=lambda i: sets[i].astype(">u4").tobytes())
        # Node 0 is the root; a node ends at depth[node] and takes its items from set owner[node].
        depth, owner, parent, set_at, path = [0], [order[0]], [0], [-1], [0]
        last = sets[order[0]][:0]
        for i in order:
            items = sets[i]
            n = min(len(items), len(last))
            differ = np.flatnonzero(items[:n] != last[:n])
            shared, lower = int(differ[0]) if len(differ) else n, 0
            while depth[path[-1]] > shared:
                lower = path.pop()
            if depth[path[-1]] < shared:
                depth.append(shared), owner.append(owner[lower]), parent.append(parent[lower]), set_at.append(-1)
                parent[lower] = len(depth) - 1
                path.append(len(depth) - 1)
            depth.append(len(items)), owner.append(i), parent.append(path[-1]), set_at.append(i)
            path.append(len(depth) - 1)
            last = items
        self.parent, self.set_at = np.array(parent), np.array(set_at)
        begin = np.array(depth)[self.parent]
        self.length = np.array(depth) - begin
        self.items = np.concatenate([sets[o][a:a + n] for o, a, n in zip(owner, begin, self.length)])
        self.start = np.cumsum(self.length) - self.length
        self.last_item = np.zeros(len(depth), np.int64)
        self.last_item[1:] = self.items[(self.start + self.length - 1)[1:]]
        longest, self.smallest = np.array(depth), np.array(depth)
        self.smallest[self.set_at < 0] = np.iinfo(np.int64).max
        for node in sorted(range(1, len(depth)), key=depth.__getitem__, reverse=True):
            longest[parent[node]] = max(longest[parent[node]], longest[node])
            self.smallest[parent[node]] = min(self.smallest[parent[node]], self.smallest[node])
        self.rest = longest - np.array(depth)
        self.parent[0] = -1
        self.children = np.argsort(self.parent, kind="stable")
        self.child_bounds = np.searchsorted(self.parent[self.children], np.arange(len(depth) + 1))

    def _below(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low, high = self.child_bounds[nodes], self.child_bounds[nodes + 1]
        source = np.repeat(np.arange(len(nodes)), high - low)
        offset = np.arange(len(source)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
        return self.children[low[source] + offset], source

    def matches(self, items: np.ndarray, member: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
        """The sets whose Jaccard similarity with `items` is at least `percent` in a hundred.

        `member` marks the items by number; `sizes` holds the length of every set of the tree.
        """
        found = []
        nodes, source = self._below(np.array([0]))
        overlap = np.zeros(1, np.int64)
        while len(nodes):
            length = self.length[nodes]
            begin = np.cumsum(length) - length
            at = np.repeat(self.start[nodes] - begin, length) + np.arange(int(length.sum()))
            overlap = overlap[source] + np.add.reduceat(member[self.items[at]], begin, dtype=np.int64)
            here = self.set_at[nodes]
            ended = here >= 0
            union = len(items) + sizes[here[ended]] - overlap[ended]
            found.append(here[ended][100 * overlap[ended] >= percent * union])
            left = len(items) - np.searchsorted(items, self.last_item[nodes], "right")
            best = overlap + np.minimum(left, self.rest[nodes])
            alive = (100 * best >= percent * (len(items) + self.smallest[nodes] - best)) & (self.rest[nodes] > 0)
            nodes, overlap = nodes[alive], overlap[alive]
            nodes, source = self._below(nodes)
        return np.concatenate(found) if found else np.zeros(0, np.int64)


def _join_cluster(percent: int):
    """Links within one block, or between two blocks, of a candidate cluster."""
    def run(group: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        # One id can have several texts with the same set.
        table = table.take(np.unique(table["set_key"].to_numpy(), return_index=True)[1])
        keys = table["set_key"].to_numpy()
        blocks = table["block"].to_numpy()
        copies = table["copies"].to_numpy()
        grams = table["grams"].combine_chunks()
        bounds = grams.offsets.to_numpy()
        _, number, often = np.unique(grams.values.to_numpy()[bounds[0]:bounds[-1]], return_inverse=True, return_counts=True)
        rank = np.empty(len(often), np.int64)
        rank[np.argsort(often, kind="stable")] = np.arange(len(often))
        items, bounds = rank[number], bounds - bounds[0]
        sets = [np.sort(items[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        sizes = np.diff(bounds).astype(np.int64)
        tree = PrefixTree(sets)
        member = np.zeros(len(often), bool)
        root = np.arange(len(sets))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        links = np.zeros(len(sets), np.int64)
        across = group[1].as_py() != group[2].as_py()
        for i, own in enumerate(sets):
            member[own] = True
            near = tree.matches(own, member, sizes, percent)
            member[own] = False
            near = near[blocks[near] != blocks[i]] if across else near[near != i]
            links[i] = copies[near].sum()
            for j in near[near > i]:
                a, b = find(i), find(int(j))
                root[max(a, b)] = min(a, b)
        top = np.array([find(i) for i in range(len(sets))])
        if len(items) > BLOCK // 10:
            give_back_memory()
        return pa.table({"set_key": keys, "linked_to": keys[top], "links": links})
    return run


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose sets of `size`-word n-grams have a Jaccard similarity of `percent` or more.

    Returns one row per input row: `doc_id`, `n_grams` (size of its set), `n_links` (documents it
    links with, copies included) and `component_id` (least id that a chain of links reaches, its
    own included). Letters A-Z count as lower case. A null text, or one without words, has an
    empty set and links with nothing; repeated rows link with each other. A row without an id
    links with rows of an equal set, but not with near copies, and is never the least of a group
    unless all are null. Other columns are not read. An empty input gives an empty result.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    keyed = pin(docs.mapInArrow(tidy(_set_keys(size)), "doc_id long, n_grams long, set_key long"))
    classes = keyed.where("n_grams > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("n_grams").alias("n_grams"))

    alone = (
        docs.select("text").mapInArrow(tidy(_counted_grams(size)), "gram long, set_key long")
        .repartition("gram").groupBy("gram").agg(F.min("set_key").alias("set_key"), F.max("set_key").alias("other"))
        .where("set_key = other").groupBy("set_key").agg(F.count("*").alias("n_alone"))
    )
    hopeful = pin(
        classes.where("first_id is not null").join(alone, "set_key", "left")
        .where(F.coalesce("n_alone", F.lit(0)) * 100 <= F.col("n_grams") * (100 - percent))
        .select("first_id", "copies")
    )
    sets = pin(
        docs.join(hopeful, docs.doc_id == hopeful.first_id, "left_semi")
        .dropDuplicates(["doc_id", "text"]).select("text")  # needs no exchange after the join
        .mapInArrow(tidy(_whole_sets(size)), "set_key long, grams array<long>")
    )
    linked = pin(_linked_sets(sets, classes.select("set_key", "copies", "n_grams"), percent))
    groups = components(linked.select(F.col("set_key").alias("u"), F.col("linked_to").alias("v")))
    counts = linked.groupBy("set_key").agg(F.sum("links").alias("links"))
    placed = classes.join(groups, classes.set_key == groups.node, "left").select(
        "set_key", "first_id", "copies", F.coalesce("root", "set_key").alias("root"))
    least = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    result = placed.join(least, "root").join(counts, "set_key", "left").select(
        "set_key", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    # Rows without words would all share one join key, so they get keys of their own.
    spread = F.when(F.col("n_grams") > 0, F.col("set_key")).otherwise(F.xxhash64("doc_id"))
    return (
        keyed.withColumn("key", spread).join(result.withColumnRenamed("set_key", "key"), "key", "left")
        .select("doc_id", "n_grams",
                F.when(F.col("n_grams") > 0, F.col("n_links")).otherwise(0).alias("n_links"),
                F.when(F.col("n_grams") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))
    )


def _linked_sets(sets: DataFrame, copies: DataFrame, percent: int) -> DataFrame:
    grams = sets.select("set_key", F.size("grams").alias("n"), F.explode("grams").alias("gram"))
    often = F.count("*").over(Window.partitionBy("gram"))
    # One number holds the order: the power of two of how often the n-gram occurs, then 57 bits of its hash.
    place = F.shiftleft(F.log2("often").cast("long"), 57).bitwiseOR(F.shiftrightunsigned("gram", 7))
    # N-grams of one set only come first in the order and need no row: they just use up the leading part.
    lead = F.expr(f"n - cast(ceil(n * {percent} / 100.0) as int) + 1 - (n - size(shared))")
    leading = (
        grams.withColumn("often", often).where("often > 1").groupBy("set_key", "n")
        .agg(F.sort_array(F.collect_list(place)).alias("shared"))
        .withColumn("lead", lead).where("lead > 0")
        .select("set_key", F.explode(F.slice("shared", F.lit(1), F.col("lead"))).alias("gram"))
    )
    leading = pin(leading)
    least = leading.groupBy("gram").agg(F.min("set_key").alias("least"), F.count("*").alias("n")).where("n > 1")
    clusters = components(leading.join(least, "gram").select(F.col("set_key").alias("u"), F.col("least").alias("v")))
    member = clusters.select(F.col("node").alias("set_key"), F.col("root").alias("cluster")).unionAll(
        clusters.select(F.col("root").alias("set_key"), F.col("root").alias("cluster")).distinct())
    member = pin(member.join(copies, "set_key"))
    blocks = member.groupBy("cluster").agg(F.ceil(F.sum("n_grams") / BLOCK).cast("int").alias("n_blocks"))
    placed = member.join(blocks, "cluster").withColumn("block", F.expr("cast(pmod(set_key, n_blocks) as int)")).join(sets, "set_key")
    partner = F.explode(F.expr("sequence(0, n_blocks - 1)"))
    placed = placed.withColumn("partner", partner).withColumn("low", F.least("block", "partner")).withColumn("high", F.greatest("block", "partner"))
    return placed.groupBy("cluster", "low", "high").applyInArrow(
        lambda group, table: _join_cluster(percent)(group, table), "set_key long, linked_to long, links long")
