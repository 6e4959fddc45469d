import random

import numpy as np

from tessel.llm import ngram_join
from tessel.llm.components import components
from tessel.llm.ngram_join import PrefixTree, similar_documents


def brute(rows):
    """Sets, link counts and least reachable id by comparing all pairs."""
    sets = {}
    for i, (_, text) in enumerate(rows):
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    near = {i: [j for j in sets if j != i and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])] for i in sets}
    out = []
    for i in sets:
        seen, todo = {i}, [i]
        while todo:
            for j in near[todo.pop()]:
                if j not in seen:
                    seen.add(j), todo.append(j)
        out.append((rows[i][0], len(sets[i]), len(near[i]), min(rows[j][0] for j in seen)))
    return sorted(out)


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(5)
    words = ["w%d" % i for i in range(60)]
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "one two"), (4, "One TWO"), (5, "two one"), (6, "É é"), (7, "é é")]
    for family in range(12):
        base = rng.choices(words, k=rng.choice([5, 6, 30, 200, 900]))
        for _ in range(rng.choice([1, 3, 12])):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 30)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), rng.choice([" ", "\n", "  "]).join(copy)))
    rows += [(len(rows) + k, rows[20][1]) for k in range(5)]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in rows], "doc_id long, text string, set_key string, n_grams string")
    got = sorted(tuple(r) for r in similar_documents(docs).select("doc_id", "n_grams", "n_links", "component_id").collect())
    assert got == brute(rows)


def test_repeated_rows_and_missing_ids(spark):
    text = "a b c d e f g"
    docs = spark.createDataFrame([(3, text), (3, text), (None, text), (None, None)], "doc_id long, text string")
    got = [tuple(r) for r in similar_documents(docs).select("doc_id", "n_links", "component_id").collect()]
    assert sorted(got, key=str) == sorted([(3, 2, 3), (3, 2, 3), (None, 2, 3), (None, 0, None)], key=str)


def test_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_prefix_tree_finds_every_similar_set():
    rng = np.random.default_rng(3)
    sets = list({tuple(np.unique(rng.integers(0, 40, rng.integers(1, 30)))) for _ in range(300)})
    sets = [np.array(s) for s in sets]
    sizes = np.array([len(s) for s in sets])
    tree = PrefixTree(sets)
    for s in sets:
        member = np.zeros(40, bool)
        member[s] = True
        want = {i for i, t in enumerate(sets) if 100 * len(np.intersect1d(s, t)) >= 60 * len(np.union1d(s, t))}
        assert set(tree.matches(s, member, sizes, 60)) == want


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, j) for j in range(8, 60)] + [(60, 59), (300, 300)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "u long, v long")).collect()}
    assert got == {**{i: 100 for i in range(101, 141)}, **{j: 7 for j in range(8, 61)}}


def test_clusters_of_several_blocks_and_texts_that_differ_in_case(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK", 150)
    rng = random.Random(7)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(40):
        words = list(base)
        for at in rng.sample(range(60), rng.randrange(3)):
            words[at] = f"x{i}"
        rows.append((i, " ".join(words)))
    rows += [(3, rows[3][1].upper()), (40, "w1 w2"), (41, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(tuple(r) for r in similar_documents(docs).select("doc_id", "n_grams", "n_links", "component_id").collect())
    assert got == brute(rows)
