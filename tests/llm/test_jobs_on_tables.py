"""Sharding, mixing, grading and language jobs on small tables that the tests build."""

import random

from pyspark.sql import functions as F

from tessel.llm import graded_quality, hilbert_shards, language_profiles, mixing


def test_shards_have_equal_counts_and_gapless_slots(spark):
    rows = [(i, f"s{i % 7}" if i % 11 else None, i * i % 97) for i in range(1003)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    got = hilbert_shards.shard_by_curve(docs, ["source", "size"], 24, ["doc_id"]).toPandas()
    assert sorted(got.doc_id) == list(range(1003))
    slots = got.groupby("shard").slot.apply(sorted)
    assert len(slots) == 24 and all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} == {41, 42}
    assert hilbert_shards.shard_by_curve(docs.limit(0), ["source", "size"], 24, ["doc_id"]).count() == 0


def test_curve_visits_neighbouring_cells(spark):
    grid = spark.range(4096).select(*[F.shiftright("id", 4 * k).bitwiseAND(15).alias(n) for k, n in enumerate("xyz")])
    cells = sorted(grid.select(hilbert_shards.curve_index([F.col(n) for n in "xyz"]).alias("at"), "x", "y", "z").collect())
    assert [c[0] for c in cells] == list(range(4096))
    assert all(sum(abs(a - b) for a, b in zip(c[1:], d[1:])) == 1 for c, d in zip(cells, cells[1:]))


def test_short_sources_pass_their_budget_to_siblings(spark):
    rows = [(i, "en", "big", 10) for i in range(1000)] + [(2000 + i, "en", "small", 10) for i in range(10)] + [(3000 + i, None, "other", 10) for i in range(500)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, lang string, source string, n long, tokens string")
    mixed = mixing.mix(docs, ["lang", "source"], F.col("n"), share=0.5, max_epochs=2)
    got = {r.source: r.n for r in mixed.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    assert got["small"] == 200 and abs(got["big"] - 3575) <= 10 and abs(got["other"] - 3775) <= 10
    assert mixed.groupBy("doc_id", "epoch").count().where("count > 1").count() == 0
    assert mixing.mix(docs.limit(0), ["lang", "source"], F.col("n")).count() == 0


def test_grades_and_languages_of_held_out_texts(spark):
    rng = random.Random(3)
    text = lambda letters, extra=(): " ".join(["".join(rng.choices(letters, k=8)) for _ in range(60)] + list(extra))
    # Made up for the test: "insult" marks grade 0 and signs mark grade 1.
    rows = [(i, text("abcde", (["insult"], ["$$$", "###"], ["fine"])[i % 3]), i % 3, "l1") for i in range(300)]
    rows += [(i, text("vwxyz", ["fine"]), 2, "l2") for i in range(300, 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, grade int, lang string")
    known, new = docs.where("doc_id % 4 > 0"), docs.where("doc_id % 4 = 0")
    model = graded_quality.learn_grades(known, known, F.col("grade"), 3)
    graded = graded_quality.grade_texts(new, model).collect()
    assert sum(round(r.expected_grade) == r.grade for r in graded) > 0.9 * len(graded)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?"), (3, "12 !?")], "doc_id long, text string")
    assert graded_quality.grade_texts(odd, model).count() == 4
    profiles = language_profiles.learn(known)
    assert all(r.lang == r.lang_pred for r in language_profiles.identify(new, profiles).collect())
    assert {(r.lang_pred, r.score) for r in language_profiles.identify(odd, profiles).collect()} == {("und", 0.0)}


def test_sources_with_a_long_common_name_get_shards_of_their_own(spark):
    rows = [(i, f"crawl-2023-{'ab'[i % 2]}", i * 7 % 101, "clash") for i in range(4800)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, position string")
    got = hilbert_shards.shard_by_curve(docs, ["source", "size"], 24, ["doc_id"]).toPandas()
    assert (got.groupby("shard").source.nunique() == 1).all() and set(got.position) == {"clash"}
