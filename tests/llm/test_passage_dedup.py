import random
from collections import Counter

from tessel.llm.passage_dedup import COVER, PERIOD, remove_repeated_passages


def brute(rows, window):
    """Kept words and removed counts by counting every window."""
    words = [(t or "").encode().split() for _, t in rows]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for (doc_id, _), w in zip(rows, words):
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        out.append((doc_id, len(w), len(gone), b" ".join(x for j, x in enumerate(w) if j not in gone).decode()))
    return sorted(out)


def test_every_offset_has_a_common_anchor():
    assert all(any((i + d) % PERIOD in COVER and (j + d) % PERIOD in COVER for d in range(PERIOD)) for i in range(PERIOD) for j in range(PERIOD))


def test_cuts_what_counting_every_window_finds(spark):
    rng = random.Random(8)
    fresh = lambda n: [f"x{rng.randrange(10**6)}é" for _ in range(n)]
    shared = [fresh(n) for n in (34, 35, 36, 50, 90, 300)]
    rows = [(0, None), (1, ""), (2, "a b"), (3, " ".join(shared[5])), (4, "go " * 200), (5, "go " * 36)]
    for _ in range(60):
        words = fresh(rng.randrange(30))
        for _ in range(rng.randrange(4)):
            part = rng.choice(shared)
            cut = rng.randrange(len(part) // 2)
            words += (part[cut:] if rng.random() < 0.5 else part) + fresh(rng.randrange(5))
        rows.append((len(rows), rng.choice([" ", "\n", "\t "]).join(words)))
    docs = spark.createDataFrame([(i, t, 9, "clash") for i, t in rows], "doc_id long, text string, n_words int, position string")
    result = remove_repeated_passages(docs)
    assert result.columns == ["doc_id", "text", "position", "n_words", "n_removed"]
    got = sorted((r.doc_id, r.n_words, r.n_removed, " ".join((r.text or "").split())) for r in result.collect())
    assert got == brute(rows, 35)


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(40))
    docs = spark.createDataFrame([(1, long), (1, long), (None, long), (None, None), (2, "keep \n this ")], "doc_id long, text string")
    got = {(r.doc_id, r.text, r.n_removed) for r in remove_repeated_passages(docs).collect()}
    assert got == {(1, "", 40), (None, long, 0), (None, None, 0), (2, "keep \n this ", 0)}
    assert remove_repeated_passages(docs.limit(0)).count() == 0
