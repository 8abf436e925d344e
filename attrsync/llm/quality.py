"""Score text quality with a logistic regression over hashed word n-grams.

Each word is seen twice: as it is spelt, and by its shape (length, case,
punctuation, whether it repeats the word before), so that n-grams of shapes
recognise shouting, tables or stuttering in words never seen before.  Weights
come from follow-the-regularised-leader updates, and a score is the average
weight of a text's n-grams.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrsync.llm.labelled import labelled_sample
from attrsync.llm.text import binary_texts, flat_words, slice_hashes, slices_by_size

TRAINING_ROWS = 10_000
"""Labelled documents that a model is fitted on, at most; one task holds their n-grams."""

HASH_BITS = 18
PASSES = 4
GOOD_FROM = 0.3
"""Probability from which a document is called good."""

SCALE = 10.0
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _kinds() -> np.ndarray:
    """Bit per kind of byte: upper case, lower case or other letter, digit, punctuation."""
    kinds = np.full(256, 8, np.uint8)
    kinds[128:] = 2
    kinds[ord("a") : ord("z") + 1] = 2
    kinds[ord("A") : ord("Z") + 1] = 1
    kinds[ord("0") : ord("9") + 1] = 4
    return kinds


def ngram_buckets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of each text's n-grams in a row per word, and word counts before each text.

    The columns are single words, pairs of words, shapes, and runs of two and three shapes.
    """
    data, starts, stops, bounds = flat_words(texts)
    words = slice_hashes(data, starts, stops)
    kind = _kinds()[data]
    kind[data == 32] = 0
    inner = np.bitwise_or.reduceat(kind, starts) if len(starts) else np.zeros(0, np.uint8)
    same = np.concatenate([[False], words[1:] == words[:-1]])[: len(words)]
    length = np.minimum(stops - starts, 15) // 4
    first, last = (kind[at].astype(np.uint64) for at in (starts, stops - 1))
    shapes = ((inner.astype(np.uint64) * np.uint64(16) + first) * np.uint64(16) + last) * np.uint64(8)
    shapes = (shapes + length.astype(np.uint64) * np.uint64(2) + same) * _MIX + np.uint64(1)

    def behind(values: np.ndarray, steps: int) -> np.ndarray:
        return np.concatenate([np.zeros(steps, np.uint64), values])[: len(values)]

    pairs = (behind(words, 1) ^ np.uint64(7)) * _MIX + words
    two = (behind(shapes, 1) ^ np.uint64(11)) * _MIX + shapes
    columns = np.stack([words, pairs, shapes, two, (behind(two, 1) ^ np.uint64(13)) * _MIX + shapes], axis=1)
    return (columns * _MIX >> np.uint64(64 - HASH_BITS)).astype(np.int32), bounds


class FollowTheLeader:
    """Logistic regression by follow-the-regularised-leader updates, one sparse example at a time."""

    def __init__(self, size: int, rate: float = 0.5, l1: float = 0.02, l2: float = 0.1):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.gradients, self.squares = np.zeros(size), np.zeros(size)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        total = self.gradients[at]
        pull = (1 + np.sqrt(self.squares[at])) / self.rate + self.l2
        return np.where(np.abs(total) > self.l1, (np.sign(total) * self.l1 - total) / pull, 0.0)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        slope = (1 / (1 + np.exp(-np.clip(weights @ values, -30, 30))) - label) * values
        grown = self.squares[at] + slope**2
        self.gradients[at] += slope - (np.sqrt(grown) - np.sqrt(self.squares[at])) / self.rate * weights
        self.squares[at] = grown


def fit_quality(documents: DataFrame, labels: DataFrame, training: Column, rows: int = TRAINING_ROWS) -> np.ndarray:
    """N-gram weights, the bias last, from at most ``rows`` labelled documents that ``training`` allows."""
    bias = 1 << HASH_BITS

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            texts, known = binary_texts(batch.column("text")), batch.column("label").to_pylist()
            for first, last in slices_by_size(texts, 1 << 20):
                buckets, bounds = ngram_buckets(texts[first:last])
                for i in range(last - first):
                    at, n = np.unique(buckets[bounds[i] : bounds[i + 1]], return_counts=True)
                    values = n * (SCALE / max(bounds[i + 1] - bounds[i], 1))
                    examples.append((np.append(at, bias).astype(np.int32), np.append(values, 1).astype(np.float32), known[first + i]))
        model = FollowTheLeader(bias + 1)
        for _ in range(PASSES):
            for at, values, label in examples:
                model.learn(at, values, label)
        weights = model.weights()
        at = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weights[at])], ["bucket", "weight"])

    sample = labelled_sample(documents, labels, "quality", training, rows).select("doc_id", "text", "label")
    in_order = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text")
    weights = np.zeros(bias + 1)
    for row in in_order.mapInArrow(fit, "bucket long, weight double").collect():
        weights[row.bucket] = row.weight
    return weights


def quality(weights: np.ndarray, text: Column) -> Column:
    """Probability from 0 to 1 that a text is good; NULL and empty texts get the bias alone."""
    table = weights.astype(np.float32)

    def score(texts):
        texts, found = binary_texts(texts), []
        for first, last in slices_by_size(texts, 1 << 20):
            buckets, bounds = ngram_buckets(texts[first:last])
            total = np.concatenate([[0.0], np.cumsum(table[buckets].sum(axis=1, dtype=np.float64))])
            found.append((total[bounds[1:]] - total[bounds[:-1]]) * SCALE / np.maximum(np.diff(bounds), 1))
        total = np.concatenate(found) if found else np.zeros(0)
        return pa.array(1 / (1 + np.exp(-np.clip(total + float(table[-1]), -30, 30))))

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "double")(text.cast("string"))
