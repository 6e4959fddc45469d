"""Abuse scores. All texts and insults here are made up for the test."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from tessel.llm.abuse import Automaton, allowed_errors, learn_abuse, score_abuse, tokens
from tessel.llm.words import slices


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_equals_edit_distance():
    rng = random.Random(8)
    draw = lambda low, high: "".join(rng.choice("abcé") for _ in range(rng.randint(low, high)))
    terms = sorted({draw(3, 11) for _ in range(25)})
    words = [draw(1, 12) for _ in range(4000)] + terms
    for term in terms:
        i = rng.randrange(len(term))
        words += [term[:i] + term[i + 1:], term[:i] + "x" + term[i:], term[:i] + "x" + term[i + 1:]]
    automaton = Automaton([(t, False) for t in terms])
    (part,) = slices(pa.array([" ".join(words), "", None]))
    hit, term, errors = automaton.match(tokens(part))
    found = dict(zip(hit.tolist(), errors.tolist()))
    for i, word in enumerate(words):
        fits = [d for t in terms if (d := distance(word, t)) <= allowed_errors(t)]
        assert found.get(i) == min(fits, default=None)
    assert all(distance(words[i], terms[t]) == e for i, t, e in zip(hit.tolist(), term.tolist(), errors.tolist()))
    (part,) = slices(pa.array(["abcab abc ab xabc"]))
    assert Automaton([("abc", True)]).match(tokens(part))[0].tolist() == [0, 1]


def _text(rng, extra=()):
    words = ["".join(rng.choices("bcdfgaeiou", k=rng.randint(2, 9))) for _ in range(80)]
    for e in extra:
        words.insert(rng.randrange(10, 70), e)
    return " ".join(words)


def test_held_out_texts_misspellings_and_quotes(spark):
    rng = random.Random(1)
    insults = ["plonkhead", "muppetry", "Dunderwit", "zlurp"]
    rows = [(i, _text(rng, rng.sample(insults, 2)), 1) if i % 8 == 0 else (i, _text(rng), 0) for i in range(1600)]
    # Reports quote an insult and are harmless.
    rows += [(i, _text(rng, [f'they wrote "{rng.choice(insults[:2])}" yesterday']), 0) for i in range(1600, 1680)]
    docs = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows], "doc_id long, text string, score string").repartition(4)
    labels = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int")
    model = learn_abuse(docs, labels.where("doc_id % 3 > 0"), F.col("toxic") == 1)
    assert {t for t, _ in model.terms} >= {"plonkhead", "muppetry", "dunderwit", "zlurp"}
    scores = {r.doc_id: r.score for r in score_abuse(docs, model).collect()}
    assert all((scores[i] >= 0.3) == bool(toxic) for i, _, toxic in rows if i % 3 == 0 and i < 1600)
    assert sum(scores[i] >= 0.3 for i in range(1602, 1680, 3)) <= 3
    odd = [(1, _text(rng, ["plonkheed"])), (2, _text(rng, ["dunderrwit"])), (3, None), (4, ""), (5, "?!"), (5, "?!"), (6, _text(rng) * 30_000 + " zlurp")]
    got = sorted((r.doc_id, r.score >= 0.3) for r in score_abuse(spark.createDataFrame(odd, "doc_id long, text string"), model).collect())
    assert got == [(1, True), (2, True), (3, False), (4, False), (5, False), (5, False), (6, True)]


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    model = learn_abuse(docs, labels, F.col("toxic") == 1)
    assert {r.score for r in score_abuse(docs, model).collect()} == {0.0}
    assert score_abuse(docs.limit(0), model).count() == 0
