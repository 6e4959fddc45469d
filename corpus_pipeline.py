"""Turns raw documents into training tokens: quality rules, near duplicates, repeated passages, mixing, encoding.

Each stage takes the documents that the one before it kept. All but the last return the columns of
`documents`, and `n_chars` follows the text where a stage cuts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.llm import byte_pairs, mixing, ngram_join, passage_dedup, quality_rules
from tessel.llm.jobs import word_count
from tessel.llm.tables import new_table, pin


def with_key(docs: DataFrame) -> DataFrame:
    """The columns that decide, and `row_key`, which only rows with the same id and text share; either may be null."""
    return docs.select(F.xxhash64(F.col("doc_id").isNull(), "doc_id", "text").alias("row_key"), "doc_id", "text", F.struct("*").alias("row"))


def drop_poor_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents that the voting rules find good, with or without an id.

    Texts are measured once, and the verdict on each is joined back by its id and text.
    """
    keyed = with_key(docs)
    measured = pin(quality_rules.measure(keyed.select(F.col("row_key").alias("doc_id"), "text")))
    judged = quality_rules.judge(measured, quality_rules.fit_rules(measured))
    good = judged.where("quality.kept").select(F.col("doc_id").alias("row_key")).distinct()
    return keyed.join(good, "row_key", "left_semi").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one row of every group of near duplicates, repeated rows included: one with the least id.

    Texts without words have no group and stay.
    """
    keyed = with_key(docs)
    groups = ngram_join.similar_documents(keyed, "row_key").where("n_links > 0")
    members = groups.groupBy(F.col("doc_id").alias("row_key")).agg(F.first("component_id").alias("component_id"), F.count("*").alias("copies"))
    members = pin(members.join(keyed.select("row_key", "doc_id").distinct(), "row_key"))
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"].alias("first_key"))
    placed = pin(members.join(first, "component_id").select("row_key", "copies", (F.col("row_key") == F.col("first_key")).alias("first")))
    single = keyed.join(placed.where("not first or copies > 1"), "row_key", "left_anti")
    repeated = keyed.join(placed.where("first and copies > 1"), "row_key", "left_semi").dropDuplicates(["row_key"])
    return single.unionByName(repeated).select("row.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages of 35 words that occur more than once; texts that lose every word go."""
    cut = passage_dedup.remove_repeated_passages(docs)
    left = cut.where("n_words > n_removed or n_removed = 0")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Balances languages and sources with flattened weights; small ones repeat for up to two epochs."""
    mixed = mixing.mix(docs, ["lang", "source"], word_count(), max_epochs=2, weight=F.pow("tokens", F.lit(0.8)))
    return mixed.select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encodes every text and decodes it again, as the tokens a trainer reads and their check."""
    ranks = byte_pairs.read_ranks(byte_pairs.vocabulary_path())
    tokens = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks)
    return tokens.select("doc_id", "lang", "source", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("decoded", 256).alias("text_sha256"))


STAGES = [
    ("quality rules", drop_poor_texts),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mixture", mix_sources),
    ("byte-level tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over `documents`; each result is written to the shared folder and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        path = new_table(spark)
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
