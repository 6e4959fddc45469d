import random

import numpy as np

from tessel.llm import suffix_arrays
from tessel.llm.suffix_arrays import Shard, common_prefixes, remove_earlier_strings, suffix_order


def brute(rows, length):
    seen, out = set(), []
    for doc_id, text in sorted(rows):
        data, gone = (text or "").encode(), set()
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone.update(range(i, i + length))
            seen.add(data[i:i + length])
        runs = sum(1 for i in gone if i - 1 not in gone)
        out.append((doc_id, bytes(b for i, b in enumerate(data) if i not in gone), len(data), len(gone), runs))
    return out


def made_up_texts(seed):
    """Invented texts that share passages, repeat themselves and hold periodic runs."""
    rng = random.Random(seed)
    fresh = lambda n: "".join(rng.choice("abcdeé \n\0") for _ in range(n))
    shared = [fresh(n) for n in (60, 99, 101, 150, 400)] + ["ab" * 120, "x" * 260]
    texts = [None, "", "short", "x" * 100, "x" * 101, shared[3], shared[3]]
    for _ in range(60):
        text = fresh(rng.randrange(80))
        for _ in range(rng.randrange(4)):
            part = rng.choice(shared)
            text += part[rng.randrange(30):len(part) - rng.randrange(30)] + fresh(rng.randrange(6))
        texts.append(text)
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_equals_a_look_up_of_every_string(spark):
    rows = made_up_texts(4)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, kept int")
    got = sorted((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_earlier_strings(docs).collect())
    assert got == brute(rows, 100)


def test_an_anchor_that_spans_shards_is_merged():
    texts = [t.encode() for _, t in made_up_texts(5) if t and len(t) > 120]
    docs, starts = np.arange(len(texts)), np.zeros(len(texts), np.int64)
    whole = Shard(texts, docs, starts, 100)
    parts = [Shard(texts[i::3], docs[i::3], starts[i::3], 100) for i in range(3)]
    for i in range(3):
        for j in range(i):
            parts[i].merge(parts[j])
    late = lambda shards: {(int(d), int(s)) for shard in shards for doc, start in shard.late for d, s in zip(doc, start)}
    assert late(parts) == late([whole]) and late([whole])


def test_small_shards_give_the_same_spans(monkeypatch):
    import pyarrow as pa

    texts = [t.encode() for _, t in made_up_texts(6) if t and len(t) > 120]
    rows = pa.RecordBatch.from_arrays([pa.array([k // 20 for k in range(len(texts))]), pa.array(range(len(texts))), pa.array([0] * len(texts), pa.int32()), pa.array(texts)],
                                      ["key", "doc_id", "start", "bytes"])
    found = {}
    for size in (700, 1 << 20):
        monkeypatch.setattr(suffix_arrays, "SHARD_BYTES", size)
        batches = list(suffix_arrays._compare(100)(iter([rows])))
        spans = [(d, at) for b in batches for d, s, e in zip(*(b[c].to_pylist() for c in ("doc_id", "start", "stop"))) for at in range(s, e)]
        by_key = {}
        for d, s in spans:
            by_key.setdefault(d // 20, set()).add((d, s))
        found[size] = by_key
    # A larger shard also sees strings of other keys, so it may only find more.
    assert all(found[700][k] <= found[1 << 20][k] for k in found[700])


def test_suffix_order_and_common_prefixes():
    data = np.frombuffer("mississippi banana bandana mississippi".encode() * 3, np.uint8)
    text = data.tobytes()
    order = suffix_order(data)
    assert [text[i:] for i in order] == sorted(text[i:] for i in range(len(text)))
    shared = common_prefixes(data, order, 50, lanes=7)
    for k in range(1, len(order)):
        a, b = text[order[k - 1]:], text[order[k]:]
        n = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
        assert shared[k] == min(n, 50)


def test_odd_rows(spark):
    text = " ".join(str(i * i) for i in range(40))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (2, text)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_removed) for r in remove_earlier_strings(docs).collect()) == [(0, 0), (1, 0), (1, 0), (2, len(text))]
    assert remove_earlier_strings(docs.limit(0)).count() == 0
