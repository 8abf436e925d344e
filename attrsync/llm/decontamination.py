"""Find documents that contain passages of a benchmark, even with some words replaced.

Each mask looks at a few fixed positions of a short stretch of words and skips
the others, so a replaced word that falls on a skipped position does not hide
the passage.  Hashes of the seen words are looked up among those of the
benchmark, and around every hit the document is laid against the benchmark item and
compared word by word.  All of it is built-in Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrsync.llm.text import text_or_empty

MASKS = ((0, 1, 2, 3, 4, 6), (0, 2, 3, 7, 8, 9))
"""Seen positions; every 13 aligned words with at most two differences have a hit under one of them."""

LONGEST_SHORT_ITEM = 12

OVERLAP_WORDS = 13
SIMILARITY = 0.8

BROADCAST_SEEDS = 2_000_000
"""Benchmark hashes, of a few dozen bytes each, up to which they are sent to every executor; more are joined by shuffle."""


def _words(column: Column) -> Column:
    return F.split(F.lower(F.btrim(column, F.lit(" \t\n\x0b\f\r"))), r"[\x20\x09-\x0D]+")


def short_masks(words: int) -> list[tuple[int, int]]:
    """(first, length) of runs of a short item, one of which is whole in every copy that is similar enough."""
    parts = words - math.ceil(words * SIMILARITY) + 1
    cuts = [words * part // parts for part in range(parts + 1)]
    return [(first, end - first) for first, end in zip(cuts, cuts[1:])]


def _seed(number: int, position: Column | int, offsets: Iterable[int]) -> Column:
    return F.xxhash64(F.lit(number), *(F.get("words", position + F.lit(offset)) for offset in offsets))


def _item_seeds(items: DataFrame) -> DataFrame:
    """(seed, item_at, item, item_words): hashes of the words that some mask sees of an item, from ``item_at`` on."""
    places = F.explode(F.sequence(F.lit(0), F.size("words") - 1))
    masks = F.explode(F.array(*[_seed(number, F.col("item_at"), mask) for number, mask in enumerate(MASKS)]))
    found = items.where(F.size("words") > LONGEST_SHORT_ITEM).withColumn("item_at", places).withColumn("seed", masks)
    runs = F.lit(None)
    for words in range(1, LONGEST_SHORT_ITEM + 1):
        own = [
            F.struct(F.lit(first).alias("item_at"), _seed(-length, F.lit(first), range(length)).alias("seed"))
            for first, length in short_masks(words)
        ]
        runs = F.when(F.size("words") == words, F.array(*own)).otherwise(runs)
    short = items.where(F.size("words") <= LONGEST_SHORT_ITEM).withColumn("run", F.explode(runs))
    short = short.select("*", "run.item_at", "run.seed").drop("run")
    return found.unionByName(short).select("seed", "item_at", "item", F.size("words").alias("item_words")).distinct()


def _text_seeds(texts: DataFrame, runs: list[int]) -> DataFrame:
    """One row per position ``at`` of ``words`` and mask, or run of one of the given lengths, with its ``seed``."""
    placed = texts.select("*", F.explode(F.sequence(F.lit(0), F.size("words") - 1)).alias("at"))
    hashes = [_seed(number, F.col("at"), mask) for number, mask in enumerate(MASKS)]
    hashes += [_seed(-length, F.col("at"), range(length)) for length in runs]
    return placed.select("*", F.explode(F.array(*hashes)).alias("seed"))


def _longest_overlap_is_close(same: Column, length: Column) -> Column:
    """Whether some ``OVERLAP_WORDS`` aligned words (all of a shorter item) are equal to ``SIMILARITY``."""
    window = F.least(length, F.lit(OVERLAP_WORDS))
    equal = lambda first: F.aggregate(F.slice(same, first, window), F.lit(0), lambda total, one: total + one)
    return F.exists(F.sequence(F.lit(1), length - window + 1), lambda first: equal(first) >= F.ceil(window * SIMILARITY))


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item of which it holds a passage.

    A passage is ``OVERLAP_WORDS`` words of an item (or all of a shorter one)
    of which at least ``SIMILARITY`` stand at the same places in the document,
    lower-cased.  Returns doc_id, item_id, ``first_word`` (where in the document the
    item's first word lies or would lie) and ``equal_words`` of ``item_words``.
    Repeated rows of an item count once, and those of a document as one.  NULL and empty texts hold nothing, and
    rows without an id are left out.
    """
    items = benchmark.select("item_id", _words(text_or_empty()).alias("words")).where("item_id IS NOT NULL AND words[0] <> ''")
    items = items.distinct().checkpoint().withColumn("item", F.monotonically_increasing_id())
    seeds = _item_seeds(items).checkpoint()
    short = [r.item_words for r in seeds.where(F.col("item_words") <= LONGEST_SHORT_ITEM).select("item_words").distinct().collect()]
    runs = sorted({length for words in short for _, length in short_masks(words)})
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    texts = documents.where("doc_id is not null").select("doc_id", _words(text_or_empty()).alias("words"))
    first_word = F.col("at") - F.col("item_at")
    beside_item = F.slice("words", F.greatest(first_word, F.lit(0)) + 1, F.col("item_words"))
    hits = _text_seeds(texts, runs).join(seeds, "seed").select(
        "doc_id", "item", first_word.alias("first_word"), beside_item.alias("beside")
    )
    # Stored before the comparison: the hash lookup then stays one compiled loop over the words of a text.
    hits = hits.distinct().checkpoint()
    hits = hits.join(items.select("item", "item_id", F.col("words").alias("item_text")), "item")
    ahead = F.least("first_word", F.lit(0))
    place = lambda k: F.when(k + ahead >= 0, F.get("beside", k + ahead))
    same = F.transform("item_text", lambda word, k: F.when(word == place(k), 1).otherwise(0))
    found = hits.select("doc_id", "item_id", "first_word", same.alias("same"), F.size("item_text").alias("item_words")).where(
        _longest_overlap_is_close(F.col("same"), F.col("item_words"))
    )
    equal = F.aggregate("same", F.lit(0), lambda total, one: total + one)
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct(equal, -F.col("first_word"), "item_words")).alias("best"))
    return best.select(
        "doc_id", "item_id", (-F.col("best.col2")).alias("first_word"), F.col("best.col1").alias("equal_words"), "best.item_words"
    )
