"""Clean a corpus and pack it for language-model training, one stage after another.

Every stage takes (spark, docs, folder) and returns a DataFrame that is stored
as Parquet before the next one reads it, so a lost executor never costs more
than the stage at work.  All stages but the last return the columns of their input.  Rows
without a ``doc_id`` cannot be told apart; they pass every filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from attrsync.llm import decontamination, jobs, packing, repeats, simhash, toxicity
from attrsync.sources.store import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model fitted on the table ``labels`` calls toxic; a NULL text stays."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.fit_toxicity(docs, labels, F.lit(True))
    return docs.where(toxicity.toxicity(model, F.col("text")) < toxicity.TOXIC_FROM)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies: of those with the smallest id, the first row stored.

    Rows are told apart by where they are stored, as ids can be shared, so
    ``docs`` has to be read from files.
    """
    stored = docs.metadataColumn("_metadata")
    place = [stored["file_path"].alias("stored_file"), stored["row_index"].alias("stored_row")]
    groups = simhash.near_duplicate_groups(
        docs.select("doc_id", "text", *place), shingle_words=4, distance=4, carried=("stored_file", "stored_row")
    ).where("component_id is not null").checkpoint()
    lowest = groups.where("doc_id = component_id").groupBy("lowest_fingerprint")
    kept = lowest.agg(F.min(F.struct("stored_file", "stored_row")).alias("first")).select("first.*")
    dropped = groups.join(kept, ["stored_file", "stored_row"], "left_anti")
    same = (stored["file_path"] == dropped.stored_file) & (stored["row_index"] == dropped.stored_row)
    return docs.join(dropped, same, "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that a document with a smaller id has too; ``n_chars`` follows the text."""
    cut = repeats.without_repeats(docs)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut


LEAST_LEAKED_WORDS = 5
"""Shorter benchmark items occur in clean documents by chance, so they are no reason to drop one."""


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a passage of ``LEAST_LEAKED_WORDS`` words or more of the table ``benchmark``."""
    overlaps = decontamination.benchmark_overlaps(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    leaked = overlaps.where(F.col("item_words") >= LEAST_LEAKED_WORDS)
    return docs.join(leaked.select("doc_id").distinct(), "doc_id", "left_anti")


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the tokens of what is left in training sequences."""
    return packing.pack_documents(docs, jobs.word_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", keep_one_of_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_passages", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents``; the result is the last stage's."""
    docs, scratch = spark.read.parquet(f"{folder}/documents.parquet"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
    return docs
