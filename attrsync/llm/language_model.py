"""Score texts with a log-bilinear language model trained on the corpus itself.

Frequent words are classes of their own, the more the larger the vocabulary; all
others share a class with words of the same ending.  The model predicts a word's class from the word before:
the score of a pair is the product of two learnt vectors plus a bias.  It is trained by
noise-contrastive estimation on the counts of neighbouring classes over the whole training
text, with the expectation over the noise taken exactly instead of sampled.
Within its class a word has its share of the class's occurrences, so that the
probabilities of all words seen in training, and of one unseen word per ending,
add up to one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from attrsync.llm.text import binary_texts, flat_words, slice_hashes, slices_by_size, small_batches

OWN_WORDS = 300
"""Words with a class of their own: this times the sixth root of the number of distinct words.

The table of neighbouring classes, which training holds in one place, so grows
with the cube root of the vocabulary: 140 MB for 10^7 distinct words, 1.4 GB for 10^10.
"""

WORDS_PER_ENDING = 3
"""Words with a class of their own for each class of endings, into which all other words fall by their last two bytes."""

VECTOR_SIZE = 32
NOISE = 10
STEPS = 100

KNOWN_WORDS = 250_000
"""At most so many words whose counts every task holds (4 MB); the counts of all others are joined by shuffle."""

PART_BYTES = 1 << 20
TRAINING_ROWS = 128
"""Classes before a word whose gradients are worked out together."""


@dataclass
class Corpus:
    """Size of the training text and its most frequent words: hash, count, and class.

    Class 0 is the end of a text, those up to ``own_words`` hold one word each,
    and the ``ending_classes`` behind them all other words.
    """

    keys: np.ndarray
    key_counts: np.ndarray
    key_classes: np.ndarray
    own_words: int
    ending_classes: int
    texts: int
    tokens: int
    distinct: int

    @property
    def classes(self) -> int:
        return 1 + self.own_words + self.ending_classes


@dataclass
class ClassModel:
    """Natural log probability of class c after class b: before[b] @ after[c] + bias[c] - total[b]."""

    before: np.ndarray
    after: np.ndarray
    bias: np.ndarray
    total: np.ndarray

    def log_probabilities(self, before: np.ndarray, after: np.ndarray) -> np.ndarray:
        """Of pairs of neighbouring classes, in slices that stay small."""
        found = self.bias[after] - self.total[before]
        for first in range(0, len(found), 1 << 15):
            part = slice(first, first + (1 << 15))
            found[part] += np.einsum("ij,ij->i", self.before[before[part]], self.after[after[part]])
        return found


@dataclass
class LanguageModel:
    """``counts`` has every word of the training text with its occurrences, ``mass`` the smoothed occurrences of each class."""

    corpus: Corpus
    counts: DataFrame
    neighbours: ClassModel
    mass: np.ndarray


def _hashed(texts: list[bytes]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of the texts: first, end, lower-cased word hashes, hashes of endings, and word counts before each text."""
    for first, last in slices_by_size(texts, PART_BYTES):
        data, starts, stops, bounds = flat_words([t.lower() for t in texts[first:last]])
        ending = slice_hashes(data, np.maximum(starts, stops - 2), stops, seed=2) >> np.uint64(48)
        yield first, last, slice_hashes(data, starts, stops).view(np.int64), ending.astype(np.int64), bounds


def _frequent_words(counts: DataFrame, limit: int) -> DataFrame:
    """The most frequent words, at most ``limit``: all from the lowest class of counts on that leaves no more of them."""
    size = F.floor(F.log2("n") * 16).cast("int")
    classes = counts.groupBy(size.alias("size")).agg(F.count("*").alias("words")).collect()
    lowest, held = math.inf, 0
    for row in sorted(classes, reverse=True):
        held += row.words
        if held > limit:
            break
        lowest = row.size
    return counts.where(size >= F.lit(lowest))


def count_words(training: DataFrame) -> tuple[DataFrame, Corpus]:
    """Occurrences of every word of the texts ``training``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        endings: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            words, first, n = np.unique(np.concatenate(held), return_index=True, return_counts=True)
            columns = [pa.array(words), pa.array(np.concatenate(endings)[first]), pa.array(n)]
            return pa.RecordBatch.from_arrays(columns, ["word", "ending", "n"])

        for batch in batches:
            for _, _, words, ending, _ in _hashed(binary_texts(batch.column(0))):
                held.append(words)
                endings.append(ending)
                if len(held) == 12:
                    yield flush()
                    held, endings = [], []
        if held:
            yield flush()

    counted = training.select(F.col("text").cast("string")).mapInArrow(count, "word long, ending long, n long")
    counts = counted.groupBy("word").agg(F.sum("n").alias("n"), F.min("ending").alias("ending")).checkpoint()
    totals = counts.agg(F.count("*").alias("distinct"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    texts = training.count()
    top = _frequent_words(counts, KNOWN_WORDS).select("word", "n", "ending").toArrow()
    top = top.sort_by([("n", "descending"), ("word", "ascending")])
    words, n, ending = (column.to_numpy() for column in top.columns)
    own_words = min(len(words), round(OWN_WORDS * totals.distinct ** (1 / 6)))
    ending_classes = own_words // WORDS_PER_ENDING + 1
    order = np.argsort(words)
    classes = np.where(order < own_words, order + 1, 1 + own_words + ending[order] % ending_classes)
    frequent = (words[order], n[order], classes, own_words, ending_classes)
    return counts, Corpus(*frequent, texts, totals.n + texts, totals.distinct + (texts > 0))


def _found(corpus: Corpus, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word stands among the frequent ones, and whether it does."""
    if not len(corpus.keys):
        return np.zeros(len(words), np.int64), np.zeros(len(words), bool)
    at = np.minimum(np.searchsorted(corpus.keys, words), len(corpus.keys) - 1)
    return at, corpus.keys[at] == words


def _neighbours(corpus: Corpus, words: np.ndarray, ending: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Class of every token (ends of texts included) and of the token before it, and where each text's tokens end."""
    at, known = _found(corpus, words)
    found = 1 + corpus.own_words + ending % corpus.ending_classes
    found[known] = corpus.key_classes[at[known]]
    texts = len(bounds) - 1
    classes = np.zeros(len(words) + texts, np.int64)
    classes[np.arange(len(words)) + np.repeat(np.arange(texts), np.diff(bounds))] = found
    return np.concatenate([[0], classes[:-1]]), classes, bounds[1:] + np.arange(texts) + 1


def _pair_counts(training: DataFrame, corpus: Corpus) -> np.ndarray:
    """How often each class follows each other class."""
    size = corpus.classes

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> pa.RecordBatch:
            pairs, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n)], ["pair", "n"])

        for batch in batches:
            for _, _, words, ending, bounds in _hashed(binary_texts(batch.column(0))):
                before, classes, _ = _neighbours(corpus, words, ending, bounds)
                held.append(before * size + classes)
                if len(held) == 12:
                    yield flush()
                    held = []
        if held:
            yield flush()

    counted = training.select(F.col("text").cast("string")).mapInArrow(count, "pair long, n long")
    pairs = counted.groupBy("pair").agg(F.sum("n").cast("float").alias("n")).toArrow()
    table = np.zeros(size * size, np.float32)
    for batch in pairs.to_batches():
        table[batch.column(0).to_numpy()] = batch.column(1).to_numpy()
    return table.reshape(size, size)


def train_log_bilinear(pairs: np.ndarray, steps: int = STEPS) -> ClassModel:
    """Probability of each class after each class, from counts of neighbouring pairs.

    Noise-contrastive estimation: tell each pair that occurs from ``NOISE`` draws
    of the second class by overall frequency.  Every step sees all pairs, a few rows at a time.
    """
    random = np.random.default_rng(0)
    size = len(pairs)
    rows = [slice(first, first + TRAINING_ROWS) for first in range(0, size, TRAINING_ROWS)]
    total = max(pairs.sum(dtype=np.float64), 1.0)
    unigram = (pairs.sum(axis=0, dtype=np.float64) + 0.5) / (total + 0.5 * size)
    share = (NOISE * pairs.sum(axis=1, dtype=np.float64) / total).astype(np.float32)
    offset, unigram = np.log(NOISE * unigram).astype(np.float32), unigram.astype(np.float32)
    weights = [random.normal(0, 0.1, (size, VECTOR_SIZE)).astype(np.float32) for _ in range(2)] + [np.log(unigram)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        before, after, bias = weights
        gradients = [np.zeros_like(w) for w in weights]
        for part in rows:
            data = pairs[part] / np.float32(total)
            real = before[part] @ after.T
            real += bias - offset
            np.clip(real, -30, 30, out=real)
            real = 1 / (1 + np.exp(-real))
            slope = (np.outer(share[part], unigram) + data) * real - data
            gradients[0][part] = slope @ after
            gradients[1] += slope.T @ before[part]
            gradients[2] += slope.sum(axis=0)
        for weight, gradient, (mean, spread) in zip(weights, gradients, moments):
            mean += 0.1 * (gradient - mean)
            spread += 0.01 * (gradient**2 - spread)
            rate = 0.05 * min(1.0, 2 * (1 - step / (steps + 1)))
            weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-9)
    before, after, bias = weights
    totals = [np.log(np.exp((before[part] @ after.T + bias).astype(np.float64)).sum(axis=1)) for part in rows]
    return ClassModel(before, after, bias, np.concatenate(totals).astype(np.float32))


def fit_language_model(training: DataFrame) -> LanguageModel:
    """Count and train on every text of ``training``."""
    counts, corpus = count_words(training)
    neighbours = train_log_bilinear(_pair_counts(training, corpus))
    own = corpus.key_classes <= corpus.own_words
    smoothed = corpus.key_counts[own] + 0.5
    mass = np.full(corpus.classes, 0.5)
    mass[0] = corpus.texts + 0.5
    mass[corpus.key_classes[own]] = smoothed
    own_words = F.broadcast(counts.sparkSession.createDataFrame(pa.table({"word": corpus.keys[own]})))
    others = counts.join(own_words, "word", "left_anti").groupBy((F.col("ending") % corpus.ending_classes).alias("ending"))
    for row in others.agg(F.sum(F.col("n") + 0.5).alias("mass")).collect():
        mass[1 + corpus.own_words + row.ending] += float(row.mass)
    return LanguageModel(corpus, counts, neighbours, mass)


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Per doc_id: n_tokens, n_known, base_score (word frequencies alone) and score (the model), as log10 probabilities.

    A NULL or empty text is its end alone.  Rows that share a doc_id are scored
    as one; so are those without an id.
    """
    corpus, neighbours, log_mass = model.corpus, model.neighbours, np.log10(model.mass)
    names = ["doc_id", "word", "n", "n_tokens", "n_known", "counts", "classes"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs = np.log10(corpus.key_counts + 0.5)
        end = np.log10(corpus.texts + 0.5)
        for batch in small_batches(batches):
            ids = batch.column(0)
            for first, last, words, ending, bounds in _hashed(binary_texts(batch.column(1))):
                before, classes, ends = _neighbours(corpus, words, ending, bounds)
                logs_10 = neighbours.log_probabilities(before, classes) / math.log(10) - log_mass[classes]
                sums = np.concatenate([[0.0], np.cumsum(logs_10, dtype=np.float64)])[np.concatenate([[0], ends])]
                at, known = _found(corpus, words)
                known_before = np.concatenate([[0], np.cumsum(known)])[bounds]
                logs_before = np.concatenate([[0.0], np.cumsum(np.where(known, logs[at], 0.0) if len(logs) else 0.0 * at)])[bounds]
                n = last - first
                own = ids.slice(first, n)
                zero = np.zeros(n, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        own, pa.array(np.arange(n)), pa.array(zero), pa.array(np.diff(bounds) + 1),
                        pa.array(np.diff(known_before) + (corpus.texts > 0)), pa.array(np.diff(logs_before) + end), pa.array(np.diff(sums)),
                    ],
                    names,
                )
                rare = np.flatnonzero(~known)
                doc = np.searchsorted(bounds, rare, side="right") - 1
                zero, none = np.zeros(len(rare), np.int64), np.zeros(len(rare))
                columns = [pa.array(words[rare]), pa.array(zero + 1), *[pa.array(zero)] * 2, *[pa.array(none)] * 2]
                yield pa.RecordBatch.from_arrays([own.take(pa.array(doc)), *columns], names)

    schema = "doc_id long, word long, n long, n_tokens long, n_known long, counts double, classes double"
    parts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, schema)
    occurrences = model.counts.select("word", F.col("n").alias("seen"))
    joined = parts.join(occurrences, "word", "left")
    count = F.coalesce(F.col("seen"), F.lit(0))
    summed = joined.groupBy("doc_id").agg(
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.col("n") * (count > 0).cast("int")).alias("n_known"),
        F.sum(F.col("counts") + F.col("n") * F.log10(count + 0.5)).alias("counts"),
        F.sum("classes").alias("classes"),
    )
    smoothed = float(np.log10(corpus.tokens + 0.5 * (corpus.distinct + 1)))
    return summed.select(
        "doc_id",
        "n_tokens",
        "n_known",
        (F.col("counts") - F.col("n_tokens") * smoothed).alias("base_score"),
        (F.col("counts") + F.col("classes")).alias("score"),
    )
