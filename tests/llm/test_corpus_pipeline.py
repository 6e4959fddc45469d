"""Stages of the corpus pipeline on documents with repeated rows and missing ids."""

import hashlib

import corpus_pipeline


def _text(start: int) -> str:
    return " ".join(f"word{i}" for i in range(start, start + 60))


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    # Made up for the test: a repeated row, a copy under another id, an id with two texts, rows without an id or words.
    rows = [(1, _text(0)), (1, _text(0)), (2, _text(0)), (2, _text(100)), (3, _text(200)), (None, _text(200)),
            (None, _text(300)), (None, _text(300)), (4, ""), (4, ""), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()]
    expected = [(1, _text(0)), (2, _text(100)), (3, _text(200)), (None, _text(300)), (4, ""), (4, ""), (5, None)]
    assert sorted(kept, key=str) == sorted(expected, key=str)


def test_each_text_is_judged_by_itself_whatever_its_id(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    good = {r.text for r in corpus_pipeline.drop_poor_texts(spark, docs, "").collect()}
    assert 0 < len(good) < docs.select("text").distinct().count()
    for number in ("null", "7"):
        same = docs.selectExpr(f"cast({number} as long) as doc_id", "text")
        assert {r.text for r in corpus_pipeline.drop_poor_texts(spark, same, "").collect()} == good


def test_repeated_passages_go_and_counts_follow(spark):
    shared = _text(0)
    rows = [(1, shared + " " + _text(100), 7, "k"), (2, _text(200) + "\n" + shared, 7, "k"), (3, shared, 7, "k"), (4, None, None, "k"), (5, "short", 9, "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, row_key string")
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, "")
    assert cut.columns == docs.columns
    got = {r.doc_id: (r.text and r.text.strip(), r.n_chars) for r in cut.collect()}
    assert got == {1: (_text(100), len(_text(100))), 2: (_text(200), len(_text(200)) + 1), 4: (None, None), 5: ("short", 9)}


def test_mixture_repeats_small_sources_only(spark):
    rows = [(i, _text(i), "en", "large") for i in range(400)] + [(i, _text(i), "de", "small") for i in range(400, 420)] + [(500, None, "de", "small")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    counts = {r.source: r["count"] for r in corpus_pipeline.mix_sources(spark, docs, "").groupBy("source").count().collect()}
    assert counts == {"small": 36, "large": 385}


def test_all_stages_in_a_row(spark, small, tmp_path):
    tokens = corpus_pipeline.run(spark, small)
    texts = {hashlib.sha256(r.text.encode()).hexdigest() for r in spark.read.parquet(f"{small}/documents.parquet").collect() if r.text}
    got = tokens.collect()
    # Most texts have no repeated passage and come through unchanged.
    assert len(got) > 50 and sum(r.text_sha256 in texts for r in got) > 0.5 * len(got) and all(r.n_tokens > 0 for r in got)
    spark.read.parquet(f"{small}/documents.parquet").limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
