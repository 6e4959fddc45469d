import math
import random
import re
from collections import Counter

from tessel.llm import ranked_search
from tessel.llm.ranked_search import search_texts

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))


def brute(docs, queries, k):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    n_texts = sum(bool(c) for _, c in counted)
    all_terms = sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in queries:
        scores = []
        for i, c in counted:
            m = 10 + (90 * sum(c.values()) * n_texts) // all_terms
            score = sum(math.floor(1000 * math.log((2 * n_texts + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(terms(text)) if c[t])
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


def test_best_texts_equal_brute_force(spark, monkeypatch):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Été", "ÉTÉ", "straße", "X1"]
    draw = lambda n: " ".join(words[min(int(rng.expovariate(0.02)), 303)] + rng.choice(["", ",", "-", "\n"]) for _ in range(n))
    docs = [(i, draw(rng.choice([1, 5, 40, 200]))) for i in range(900)]
    docs += [(900 + i, docs[17][1]) for i in range(60)] + [(960, None), (961, ""), (962, "?! -"), (962, "?! -"), (963, "w1 " * 90_000), (964, "straße straße")]
    queries = [(i, draw(12)) for i in range(20)] + [(20, docs[17][1]), (21, None), (22, "..."), (23, "unheard"), (24, "Straße x1 straße"), (25, "w1")]
    table = spark.createDataFrame([(i, t, "clash") for i, t in docs], "doc_id long, text string, terms string").repartition(3)
    asked = spark.createDataFrame(queries, "item_id long, text string")
    expected = sorted(brute(docs, queries, 10))
    assert sorted(tuple(r) for r in search_texts(table, asked).collect()) == expected
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 40)  # several blocks of queries
    assert sorted(tuple(r) for r in search_texts(table, asked).collect()) == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "a a")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_texts(docs.limit(0), asked).count() == 0 and search_texts(docs, asked.limit(0)).count() == 0
    assert [r.doc_id for r in search_texts(docs, asked).collect()] == [1]
