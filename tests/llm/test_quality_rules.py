import random
from collections import Counter

from tessel.llm.quality_rules import fit_rules, judge, measure


def brute(text):
    words = (text or "").encode().split()
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(triples)
    lines = [line for line in (text or "").encode().split(b"\n") if line.split()]
    return (len(words), sum(len(w.decode()) for w in words), sum((text or "").count(c) for c in "#*$%&|<>"),
            len(lines) - len(set(lines)), len({i + k for i, t in enumerate(triples) if seen[t] > 1 for k in range(3)}))


def test_measures_and_verdicts(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgé") for _ in range(rng.randrange(2, 9)))
    clean = ["\n".join(" ".join(word() for _ in range(20)) for _ in range(5)) for _ in range(200)]
    # Made up for the test: shouting, signs on every word, and repetition.
    bad = [t.upper().replace(" ", "!! ") for t in clean[:12]] + [t.replace(" ", "$$$ ") for t in clean[12:24]] + ["buy now " * 60] * 6
    odd = [None, "", " \n\t", "a", "a a a a", "x\x0by\x0cz\r", "same line\nsame line\n same line"]
    texts = clean + bad + odd
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    measured = measure(docs)
    got = {r.doc_id: r.quality for r in judge(measured, fit_rules(measured)).collect()}
    assert all((q.n_words, q.word_chars, q.n_symbols, q.n_dup_lines, q.n_repeat_words) == brute(texts[i]) for i, q in got.items())
    assert [got[i].kept for i in range(len(texts))] == [True] * len(clean) + [False] * (len(bad) + len(odd))
    empty = measure(docs.limit(0))
    assert judge(empty, fit_rules(empty)).count() == 0
