"""Byte-level BPE over a corpus: every distinct pre-token is encoded once, wherever it occurs.

Texts are cut into pre-tokens once and gathered in chunks. A chunk keeps the positions of its
pre-tokens as numbers, and only its distinct ones travel, dealt into buckets by their hash: equal ones
from all chunks meet in a bucket, are encoded once, and their ids go back to the chunks that asked,
where the documents are put together by position. Decoding looks every id up in the token-byte table,
which has as many rows as the vocabulary and so is safe to send to all tasks.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessel.llm.tables import give_back_memory, tidy

#: How a text is cut before merging: contractions, letters, numbers, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Text of a chunk; a longer text makes a chunk of its own.
CHUNK_BYTES = 4 << 20
#: Text of the corpus for each bucket of distinct pre-tokens.
BUCKET_BYTES = 16 << 20


def read_ranks(path: str) -> dict[bytes, int]:
    """The vocabulary of a rank file on this machine: one base64 token and its id on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers below 2**32, compressed byte by byte of their size, as the high bytes are mostly zero."""
    return zstandard.compress(np.ascontiguousarray(numbers, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1).T.copy().view("<u4").ravel()


class _Chunk:
    """Documents as numbers of their pre-tokens, which are numbered as they first appear."""

    def __init__(self):
        self.rows, self.texts, self.numbers, self.size = [], [], {}, 0

    def add(self, row: pa.Array, size: int, found: list[str]) -> None:
        for word in dict.fromkeys(found):
            self.numbers.setdefault(word, len(self.numbers))
        self.rows.append(row)
        self.texts.append(np.fromiter(map(self.numbers.__getitem__, found), np.uint32, len(found)))
        self.size += size

    def record(self, name: int, n_buckets: int) -> pa.RecordBatch:
        words = [word.encode() for word in self.numbers]
        bucket = np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % np.uint32(n_buckets)
        order = np.argsort(bucket, kind="stable")
        used, first = np.unique(bucket[order], return_index=True)
        asked = []
        for number, part in zip(used.tolist(), np.split(order, first[1:])):
            own = [words[i] for i in part.tolist()]
            asked.append({"bucket": number, "sizes": _pack([len(w) for w in own]), "words": zstandard.compress(b"".join(own))})
        sizes = np.array([len(t) for t in self.texts], np.uint32)
        rows = pa.ListArray.from_arrays(pa.array([0, len(self.rows)], pa.int32()), pa.concat_arrays(self.rows))
        return pa.RecordBatch.from_arrays(
            [pa.array([name], pa.int64()), rows, *(pa.array([_pack(x)], pa.binary()) for x in (sizes, np.concatenate(self.texts), bucket)),
             pa.array([asked], pa.list_(pa.struct([("bucket", pa.int32()), ("sizes", pa.binary()), ("words", pa.binary())])))],
            ["chunk", "rows", "sizes", "numbers", "buckets", "asked"])


def _chunks(n_buckets: int):
    def run(batches):
        find, chunk, name = regex.compile(SPLIT).findall, _Chunk(), TaskContext.get().partitionId() << 32
        for batch in batches:
            rows, texts = batch.columns
            for i, size in enumerate(pc.binary_length(texts).fill_null(0).to_pylist()):
                if chunk.rows and chunk.size + size > CHUNK_BYTES:
                    yield chunk.record(name, n_buckets)
                    chunk, name = _Chunk(), name + 1
                chunk.add(rows.slice(i, 1), size, find(texts[i].as_py() or ""))
        if chunk.rows:
            yield chunk.record(name, n_buckets)
    return run


def _requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct pre-tokens of every chunk, a row for each bucket."""
    for batch in batches:
        asked = batch.column(5)
        chunk = batch.column(0).take(pc.list_parent_indices(asked))
        yield pa.RecordBatch.from_arrays([chunk, *asked.flatten().flatten()], ["chunk", "bucket", "sizes", "words"])


def _encode(ranks):
    """Encodes each word of a bucket once; the rows of a partition are sorted by bucket."""
    def run(batches):
        coder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks.value, special_tokens={})
        last, codes = None, {}
        for batch in batches:
            for chunk, bucket, sizes, words in zip(*(column.to_pylist() for column in batch.columns)):
                if bucket != last:
                    last, codes = bucket, {}
                words, stops = zstandard.decompress(words), np.cumsum(_unpack(sizes), dtype=np.int64).tolist()
                found = []
                for start, stop in zip([0, *stops], stops):
                    word = words[start:stop]
                    if word not in codes:
                        codes[word] = np.array(coder.encode_ordinary(word.decode()), "<u4").tobytes()
                    found.append(codes[word])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([chunk], pa.int64()), pa.array([bucket], pa.int32()), pa.array([_pack([len(c) // 4 for c in found])], pa.binary()),
                     pa.array([_pack(np.frombuffer(b"".join(found), "<u4"))], pa.binary())], ["chunk", "bucket", "n_ids", "ids"])
    return run


def _reassemble(chunk: pa.Table, answers: pa.Table) -> pa.Table:
    """The ids of every document of a chunk, in the order of its pre-tokens."""
    sizes, numbers, buckets = (_unpack(chunk[name][0].as_py()) for name in ("sizes", "numbers", "buckets"))
    rows = chunk["rows"].combine_chunks().flatten()
    answers = answers.sort_by("bucket")
    n_ids, ids = (np.concatenate([np.zeros(0, np.uint32), *map(_unpack, answers[name].to_pylist())]) for name in ("n_ids", "ids"))
    # Answers come by bucket, and in a bucket in the order of the numbers.
    length, start = np.zeros(len(buckets), np.int64), np.zeros(len(buckets), np.int64)
    order = np.argsort(buckets, kind="stable")
    length[order], start[order] = n_ids, np.cumsum(n_ids, dtype=np.int64) - n_ids
    stops, found = np.cumsum(sizes, dtype=np.int64), []
    for low, high in zip(stops - sizes, stops):
        own = numbers[low:high]
        many = length[own]
        at = np.repeat(start[own] - np.cumsum(many) + many, many) + np.arange(int(many.sum()))
        found.append(ids[at].tobytes())
    give_back_memory()
    return pa.table({"row": rows, "ids": pa.array(found, pa.binary())})


def encode(docs: DataFrame, ranks: dict[bytes, int], text_column: str = "text") -> DataFrame:
    """The input's columns without the text, plus `ids`: its tokens as little-endian 32-bit numbers.

    Every match of the split pattern is encoded on its own and no special tokens are used. Null and
    empty texts have no ids; repeated rows are encoded alike; an input column `ids` is replaced.
    The input must give its rows in the same order when a lost task is run again, as files and
    checkpoints do.
    """
    names = [c for c in docs.columns if c not in (text_column, "ids")]
    text = F.col(f"`{text_column}`")
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    n_buckets = max(1, round(total / BUCKET_BYTES))
    row = F.struct(*[F.col(f"`{c}`") for c in names]) if names else F.struct(F.lit(0).alias("none"))
    rows = docs.select(row.alias("row"), text.alias("text"))
    kind = rows.schema["row"].dataType
    binary = lambda *fields: [T.StructField(f, T.BinaryType()) for f in fields]
    asked = T.StructType([T.StructField("bucket", T.IntegerType()), *binary("sizes", "words")])
    chunks = rows.mapInArrow(tidy(_chunks(n_buckets)), T.StructType([
        T.StructField("chunk", T.LongType()), T.StructField("rows", T.ArrayType(kind)), *binary("sizes", "numbers", "buckets"), T.StructField("asked", T.ArrayType(asked))]))
    # Both uses take all columns, so that they read one exchange and texts are split once.
    placed = chunks.repartition(max(1, round(total / CHUNK_BYTES / 2)), "chunk")
    table = docs.sparkSession.sparkContext.broadcast(ranks)
    answers = (
        placed.mapInArrow(tidy(_requests), "chunk long, bucket int, sizes binary, words binary")
        .repartition(n_buckets, "bucket").sortWithinPartitions("bucket")
        .mapInArrow(tidy(_encode(table)), "chunk long, bucket int, n_ids binary, ids binary")
    )
    joined = placed.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(
        lambda chunk, answers: _reassemble(chunk, answers), T.StructType([T.StructField("row", kind), *binary("ids")]))
    return joined.select(*[F.col("row")[c].alias(c) for c in names], "ids")


def decode(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Adds `decoded`, the bytes that the column `ids` stands for; null ids decode to null."""
    table = tokens.sparkSession.sparkContext.broadcast(ranks)

    def run(batches):
        spelled = {rank: token for token, rank in table.value.items()}
        at = tokens_at
        for batch in batches:
            texts = [None if x is None else b"".join(map(spelled.__getitem__, np.frombuffer(x, "<u4").tolist())) for x in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    tokens = tokens.drop("decoded")
    tokens_at = tokens.columns.index("ids")
    return tokens.mapInArrow(tidy(run), T.StructType([*tokens.schema.fields, T.StructField("decoded", T.BinaryType())]))


def vocabulary_path(folder: str | None = None) -> str:
    """The multilingual rank file in a folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
