import numpy as np
import pytest
import tiktoken

from tessel.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(byte_pairs.vocabulary_path())


@pytest.mark.parametrize(("chunk_bytes", "bucket_bytes"), [(10, 1000), (1 << 25, 1 << 25), (1 << 25, 1000)])
def test_round_trip_equals_the_tokenizer(spark, ranks, monkeypatch, chunk_bytes, bucket_bytes):
    monkeypatch.setattr(byte_pairs, "CHUNK_BYTES", chunk_bytes)
    monkeypatch.setattr(byte_pairs, "BUCKET_BYTES", bucket_bytes)
    texts = [None, "", " ", "don't stop", "  two  spaces \n\n", "naïve 123 ½ 漢字 🎉", "<|endoftext|>", "x" * 5000, "a\0b", "same", "same"]
    docs = spark.createDataFrame([(i, t, "clash", None) for i, t in enumerate(texts)], "doc_id long, text string, ids string, word string")
    coder = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks).collect()}
    assert got == {i: (coder.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(texts)}


def test_repeated_rows_and_an_empty_table(spark, ranks):
    docs = spark.createDataFrame([(1, "one"), (1, "one")], "doc_id long, text string")
    assert byte_pairs.encode(docs, ranks).count() == 2
    assert byte_pairs.encode(docs.limit(0), ranks).count() == 0
