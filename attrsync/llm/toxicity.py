"""Find toxic passages: the highest-scoring stretches of words, and how unlikely they are by chance.

A word scores by how much more often it occurs in toxic than in clean
documents, as a log-odds whose Dirichlet prior is centred on words with the
same beginning; so inflected and unseen forms of a known stem count too.  All
other words cost a little.  One linear scan finds every maximal-scoring segment,
and extreme-value statistics of clean text tell which scores are significant
for a document's length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrsync.llm.labelled import labelled_sample
from attrsync.llm.text import binary_texts, flat_words, slice_hashes, slices_by_size

TRAINING_ROWS = 40_000
"""Labelled documents that a model is fitted on, at most."""

STEM_BYTES = 4
PRIOR_DOCUMENTS = 3.0
"""Documents that a word's prior counts for."""

LEAST_LOG_ODDS = 2.5
"""A word counts as evidence from here on."""

GAP_COST = 0.05
"""What every other word takes off a segment's score."""

TOXIC_FROM = 0.3
"""Probability from which a document is called toxic."""

MOST_WITHOUT_EVIDENCE = -1.0
"""Log-odds of a text without any evidence, at most: however few labels there are, it is never called toxic."""

_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[list(b".,;:!?\"'()")] = True
PART_BYTES = 1 << 20


@dataclass
class ToxicityModel:
    """Evidence per word and per stem by hash, and the statistics that turn segments into a probability."""

    words: np.ndarray
    word_scores: np.ndarray
    stems: np.ndarray
    stem_scores: np.ndarray
    decay: float = 1.0
    rate: float = 1.0
    slope: float = 1.0
    intercept: float = -10.0


def maximal_segments(places: list[int], scores: list[float], gap_cost: float = GAP_COST) -> list[float]:
    """Scores of all maximal segments over positive ``scores`` at ``places``, each word between costing ``gap_cost``.

    Linear in the number of scores: a segment remembers the nearest one before
    it that starts from a lower total.
    """
    found: list[tuple[float, float, int]] = []
    total, last = 0.0, -1
    for place, score in zip(places, scores):
        total -= gap_cost * (place - last - 1)
        low, total, last = total, total + score, place
        while True:
            before = len(found) - 1
            while before >= 0 and found[before][0] >= low:
                before = found[before][2]
            if before < 0 or found[before][1] >= total:
                found.append((low, total, before))
                break
            low = found[before][0]
            del found[before:]
    return [high - low for low, high, _ in found]


def _hashed_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of words without outer punctuation, hashes of their stems, and word counts before each text."""
    data, starts, stops, bounds = flat_words([t.lower() for t in texts])
    if len(starts):
        for _ in range(2):
            starts = starts + (_PUNCTUATION[data[starts]] & (stops - starts > 1))
            stops = stops - (_PUNCTUATION[data[stops - 1]] & (stops - starts > 1))
    stems = slice_hashes(data, starts, np.minimum(starts + STEM_BYTES, stops), seed=1)
    return slice_hashes(data, starts, stops), stems, bounds


def _looked_up(keys: np.ndarray, scores: np.ndarray, wanted: np.ndarray, default: np.ndarray | float) -> np.ndarray:
    if not len(keys):
        return np.broadcast_to(default, wanted.shape)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, scores[at], default)


def segments(texts: list[bytes], model: ToxicityModel) -> Iterator[tuple[int, list[float], list[float]]]:
    """Per text: its word count, the scores of its evidence, and those of its maximal segments."""
    for first, last in slices_by_size(texts, PART_BYTES):
        words, stems, bounds = _hashed_words(texts[first:last])
        scores = _looked_up(model.words, model.word_scores, words, _looked_up(model.stems, model.stem_scores, stems, 0.0))
        places = np.flatnonzero(scores > 0)
        cuts = np.searchsorted(places, bounds)
        for i in range(last - first):
            own = places[cuts[i] : cuts[i + 1]]
            values = scores[own].tolist()
            yield int(bounds[i + 1] - bounds[i]), values, maximal_segments((own - bounds[i]).tolist(), values)


def _evidence(words: int, found: list[float], model: ToxicityModel) -> float:
    """How far all significant segments exceed what clean text of this length shows by chance."""
    chance = np.log(max(model.rate * max(words, 1), 1.0))
    return float(sum(max(model.decay * s - chance, 0.0) for s in found))


def _count_documents(sample: DataFrame) -> DataFrame:
    """Toxic and clean documents per word and per stem."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = binary_texts(batch.column("text"))
            toxic = batch.column("label").to_numpy(zero_copy_only=False) == 1
            for first, last in slices_by_size(texts, PART_BYTES):
                *hashes, bounds = _hashed_words(texts[first:last])
                doc = np.repeat(np.arange(first, last), np.diff(bounds))
                for stem, keys in enumerate(hashes):
                    pairs = np.unique(np.stack([keys, doc.astype(np.uint64)]), axis=1)
                    key, where = np.unique(pairs[0], return_inverse=True)
                    labels = toxic[pairs[1].astype(np.int64)]
                    counts = [np.bincount(where, weights=w, minlength=len(key)) for w in (labels, ~labels)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(key), stem == 1)), pa.array(key.view(np.int64)), *map(pa.array, counts)],
                        ["stem", "key", "toxic", "clean"],
                    )

    counted = sample.mapInArrow(count, "stem boolean, key long, toxic double, clean double")
    return counted.groupBy("stem", "key").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _learn_words(sample: DataFrame) -> ToxicityModel:
    """Log-odds of words and stems that lean clearly to toxic documents, or differ from a stem that does."""
    counts = _count_documents(sample).where("toxic >= 2 or clean >= 20").checkpoint()
    sizes = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0) + 0.5, sizes.get(0, 0) + 0.5

    def odds(frame: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rows = frame.select("key", "toxic", "clean").toArrow()
        order = np.argsort(rows["key"].to_numpy().view(np.uint64))
        return tuple(rows[c].to_numpy()[order] for c in ("key", "toxic", "clean"))

    leaning = F.col("toxic") / toxic > F.col("clean") / clean * 3
    key, t, c = odds(counts.where(F.col("stem") & leaning & (F.col("toxic") >= 4)))
    share = toxic / (toxic + clean)

    def log_odds(t: np.ndarray, c: np.ndarray, prior: np.ndarray | float) -> np.ndarray:
        p = (t + PRIOR_DOCUMENTS * prior) / (t + c + PRIOR_DOCUMENTS)
        return np.log(p / (1 - p)) - np.log(share / (1 - share))

    stem_scores = log_odds(t, c, share)
    kept = stem_scores > LEAST_LOG_ODDS
    stems, stem_scores = key[kept].view(np.uint64), stem_scores[kept]
    key, t, c = odds(counts.where(~F.col("stem") & ((leaning & (F.col("toxic") >= 4)) | (F.col("clean") >= 20))))
    scores = log_odds(t, c, share)
    return ToxicityModel(key.view(np.uint64), np.where(scores > LEAST_LOG_ODDS, scores, 0.0), stems, stem_scores)


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of a one-variable logistic regression with a weak pull to zero."""
    features, weights = np.stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(weights @ features, -30, 30)))
        slope = features @ (p - y) + 0.01 * weights
        curve = (features * (p * (1 - p))) @ features.T + 0.01 * np.eye(2)
        weights = weights - np.linalg.solve(curve, slope)
    return float(weights[0]), float(weights[1])


def _calibrate(sample: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Set the extreme-value statistics from clean documents, and the probability from both kinds."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, values, found = zip(*segments(binary_texts(batch.column("text")), model)) if batch.num_rows else ([],) * 3
            doubles = pa.list_(pa.float64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("label"), pa.array(n, pa.int64()), pa.array(values, doubles), pa.array(found, doubles)],
                ["label", "n", "evidence", "segments"],
            )

    rows = sample.select("text", "label").mapInArrow(
        scan, "label int, n long, evidence array<double>, segments array<double>"
    ).collect()
    clean = [r for r in rows if r.label != 1]
    values = np.array([v for r in clean for v in r.evidence])
    total = sum(r.n for r in clean)

    def excess(decay: float) -> float:
        return np.exp(decay * values).sum() + (total - len(values)) * np.exp(-decay * GAP_COST) - total

    low, high = 0.0, 1.0
    if len(values) and excess(high) > 0:
        for _ in range(40):
            middle = (low + high) / 2
            low, high = (low, middle) if excess(middle) > 0 else (middle, high)
    model.decay = max(high, 0.05)
    chances = sum(r.n * np.exp(-model.decay * max(r.segments, default=0.0)) for r in clean)
    model.rate = len(clean) / chances if chances else 1.0
    x = np.array([np.log1p(_evidence(r.n, r.segments, model)) for r in rows])
    if len(x):
        model.slope, intercept = _fit_logistic(x, np.array([r.label == 1 for r in rows], float))
        model.intercept = min(intercept, MOST_WITHOUT_EVIDENCE)
    return model


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, training: Column, rows: int = TRAINING_ROWS
) -> ToxicityModel:
    """Learn from at most ``rows`` documents whose label ``toxic`` is known and that ``training`` allows.

    Four fifths of them give the words' log-odds, the rest the calibration.
    Without labelled rows, or with too few to learn a word from, the model finds nothing toxic.
    """
    sample = labelled_sample(documents, labels, "toxic", training, rows).checkpoint()
    held = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0
    return _calibrate(sample.where(held), _learn_words(sample.where(~held)))


def toxicity(model: ToxicityModel, text: Column) -> Column:
    """Probability from 0 to 1 that a text is toxic; NULL and empty texts score as texts without evidence."""

    def score(texts):
        found = [np.log1p(_evidence(n, s, model)) for n, _, s in segments(binary_texts(texts), model)]
        return pa.array(1 / (1 + np.exp(-(model.slope * np.array(found, float) + model.intercept))))

    score.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(score, "double")(text.cast("string"))
