"""Ready-made jobs over a folder of ``<table>.parquet`` tables: ``(spark, folder) -> DataFrame``.

Each runs one operator of this package over the whole table and returns a row
per document (or page, or vector) that can be compared between runs: ids,
counts and digests instead of full texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrsync.llm import decontamination, embeddings, html_text, language_model, packing, personal_data, quality, repeats, sharding, simhash
from attrsync.llm import toxicity as toxic
from attrsync.llm.text import WHITE_SPACE, id_remainder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def word_tokenizer() -> str:
    """The word-level BPE vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of at most 4096 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), word_tokenizer())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, learnt from three quarters of the labelled ones."""
    documents, fold = _table(spark, folder, "documents"), id_remainder("doc_id", 4)
    model = toxic.fit_toxicity(documents, _table(spark, folder, "labels"), fold != 2)
    scored = documents.select("doc_id", (fold == 2).alias("held_out"), toxic.toxicity(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= toxic.TOXIC_FROM).cast("int"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, and where."""
    return decontamination.benchmark_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def fingerprint_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id among its near copies."""
    groups = simhash.near_duplicate_groups(_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document loses because an earlier document has them, and a digest of what stays."""
    kept = repeats.without_repeats(_table(spark, folder, "documents").select("doc_id", "text"), counts=True)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), WHITE_SPACE, " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words.cast("binary"), 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of each document under the language model and under word frequencies alone.

    A fifth of the documents is held out: the model never sees their texts.
    """
    documents, fold = _table(spark, folder, "documents"), id_remainder("doc_id", 5)
    model = language_model.fit_language_model(documents.where(fold != 1))
    return language_model.score_texts(documents, model).select(
        "doc_id",
        (fold == 1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.corpus.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document, 24 shards of nearly equal bytes with equal texts together."""
    shards = sharding.shard_by_bytes(_table(spark, folder, "documents"), shards=24)
    return shards.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is good, learnt from four fifths of the labelled ones."""
    documents, fold = _table(spark, folder, "documents"), id_remainder("doc_id", 5)
    weights = quality.fit_quality(documents, _table(spark, folder, "labels"), fold != 0)
    scored = documents.select("doc_id", (fold == 0).alias("held_out"), quality.quality(weights, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.GOOD_FROM).cast("int"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page and its length in characters."""
    return html_text.extract_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """How many other embeddings lie within a cosine of 0.9 of each, and which one stands for its group."""
    return embeddings.near_duplicate_vectors(_table(spark, folder, "embeddings"), cosine=0.9)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data: what has the usual form, and what only its context gives away."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    kinds = F.transform("base", lambda span: span["kind"])
    counts = [
        (F.size("base") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{name}")
        for i, name in enumerate(personal_data.KINDS)
    ]
    return found.select(
        "doc_id",
        *counts,
        F.sha2(personal_data.span_list(F.col("base")).cast("binary"), 256).alias("base_sha256"),
        personal_data.span_list(F.concat("base", "added")).alias("spans"),
    )
