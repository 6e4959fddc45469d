"""The jobs of this package over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessel.llm import (
    abuse,
    byte_pairs,
    graded_quality,
    hilbert_shards,
    inner_products,
    language_profiles,
    mixing,
    ngram_join,
    passage_dedup,
    quality_rules,
    ranked_search,
    suffix_arrays,
    whitening,
)
from tessel.llm.tables import pin


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of `documents` by five-word shingles at a Jaccard similarity of 0.8."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return ngram_join.similar_documents(docs).withColumnRenamed("n_grams", "n_shingles")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cuts every passage of 35 words that occurs twice or more in `documents`."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    cut = passage_dedup.remove_repeated_passages(docs)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def rule_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judges every text of `documents` by rules that vote with estimated accuracies."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    measured = pin(quality_rules.measure(docs))  # a few numbers per document
    judged = quality_rules.judge(measured, quality_rules.fit_rules(measured))
    return judged.select("doc_id", "quality.*").drop("n_lines", "n_capitals", "n_marks", "n_distinct_words")


def token_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Encodes every text of `documents` with the multilingual byte-level BPE and decodes it again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    ranks = byte_pairs.read_ranks(byte_pairs.vocabulary_path(tokenizers))
    tokens = byte_pairs.decode(byte_pairs.encode(docs, ranks), ranks)
    return tokens.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                         F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicts the language of every text of `documents`; a third of them is never learned from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    profiles = language_profiles.learn(docs.where(~held_out))
    return language_profiles.identify(docs.drop("lang"), profiles).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector of `embeddings` with all others."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return inner_products.top_inner_products(vectors, F.col("vec_id") % 20 == 0)


def curve_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deals `documents` into 24 shards of equal counts that are compact in source, language and size."""
    text = F.coalesce("text", F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    sharded = hilbert_shards.shard_by_curve(docs, ["source", "lang", "size"], 24, ["text_crc32", "doc_id"])
    return sharded.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def word_count(text: str = "text"):
    blanks = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", "     ")
    return F.size(F.array_remove(F.split(blanks, " "), ""))


def weighted_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Mixes `documents` over length, language and source with flattened weights and up to four epochs."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", F.when(F.octet_length("text") >= 4000, "long").otherwise("short").alias("domain"), "lang", "source", word_count().alias("n_words"))
    return mixing.mix(pin(docs), ["domain", "lang", "source"], F.col("n_words"), weight=F.pow("tokens", F.lit(0.7)))


def text_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grades every text of `documents`: 0 toxic, 1 poor, 2 good; selects those that are likely good."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    model = graded_quality.learn_grades(docs, labels, grade, 3)
    return graded_quality.grade_texts(docs, model).select("doc_id", "expected_grade", "p_top", (F.col("p_top") >= 0.5).alias("selected"))


def earlier_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Cuts from `documents` every string of 100 bytes that occurred before."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    cut = suffix_arrays.remove_earlier_strings(docs)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten texts of `documents` that match each item of `benchmark` best."""
    docs, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return ranked_search.search_texts(docs, items)


def toxic_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every text of `documents` for toxicity; a quarter of the labels is never learned from."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out)
    model = abuse.learn_abuse(docs, labels, F.col("toxic") == 1)
    return abuse.score_abuse(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The first 16 whitened components of every vector of `embeddings`."""
    whitened = whitening.whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
    return whitened.withColumn("deviation", F.col("deviation").cast("long"))
