"""Every stage of the corpus pipeline on small made-up documents with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from attrsync.sources.store import work_dir


def _sentence(seed: int, words: int = 60) -> str:
    rnd = random.Random(seed)
    return " ".join(rnd.choice("abcdefgh") + rnd.choice(["an", "or", "ist"]) + str(rnd.randrange(900)) for _ in range(words))


LEAKED, PASSAGE = _sentence(1, 30), _sentence(2, 55)

DOCUMENTS = [
    (1, _sentence(11)),
    (1, _sentence(12)),
    (2, _sentence(11)),
    (3, _sentence(13)),
    (3, _sentence(13)),
    (4, f"{_sentence(14)} {PASSAGE}"),
    (5, f"{_sentence(15)} {PASSAGE} {_sentence(16)}"),
    (6, f"{_sentence(17)} {LEAKED}"),
    (7, None),
    (8, ""),
    (9, _sentence(18, 20_000)),
    (None, _sentence(11)),
    (None, None),
]
"""Ids 1 and 3 are shared: by different texts, and by a repeated row."""


@pytest.fixture(scope="module")
def folder(spark):
    path = work_dir(spark, "pipeline-test")
    rows = [(i, text, len(text or ""), "x", k) for k, (i, text) in enumerate(DOCUMENTS)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n_chars int, first string, component_id int")
    documents.repartition(3).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, LEAKED), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def _texts(rows):
    return sorted(((r.doc_id, r.text) for r in rows.collect()), key=str)


def test_without_labels_no_document_is_toxic(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert _texts(corpus_pipeline.drop_toxic(spark, docs, folder)) == sorted(DOCUMENTS, key=str)


def test_near_copies_are_dropped_row_by_row(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, folder)
    gone = [DOCUMENTS[2], DOCUMENTS[4], DOCUMENTS[9]]
    expected = list(DOCUMENTS)
    for row in gone:
        expected.remove(row)
    assert kept.columns == docs.columns and _texts(kept) == sorted(expected, key=str)


def test_passages_stay_in_the_first_document_only(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("doc_id > 3 or doc_id is null")
    cut = corpus_pipeline.cut_repeated_passages(spark, docs, folder)
    expected = [row for row in DOCUMENTS if row[0] is None or row[0] > 3]
    expected[1] = (5, f"{_sentence(15)} {_sentence(16)}")
    assert cut.columns == docs.columns and _texts(cut) == sorted(expected, key=str)
    assert cut.where("n_chars <> length(text)").count() == 0


def test_documents_with_benchmark_passages_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_benchmark_passages(spark, docs, folder)
    assert _texts(kept) == sorted((row for row in DOCUMENTS if row[0] != 6), key=str)


def test_the_stages_in_a_row(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert ids == {1, 3, 4, 5, 7, 9, None}
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").count() == 0


def test_an_empty_corpus(spark, folder):
    empty = work_dir(spark, "pipeline-test")
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
