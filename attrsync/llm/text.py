"""Words of document texts, as every operator of this package reads them.

Words are runs of bytes other than the six ASCII white-space characters; a
NULL text has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
"""Everything that separates words, as a regular expression."""


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def id_remainder(column: str, divisor: int) -> Column:
    """crc32 of an id written as text, modulo ``divisor``: a stable split of rows into folds."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % divisor


def binary_texts(texts: pa.Array) -> list[bytes]:
    """The texts as UTF-8 bytes, NULL as empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The batches in slices of a few rows, so that no task holds many texts twice."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield batch.slice(first, rows)


def records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """All rows as tuples, a thousand at a time in memory."""
    for batch in small_batches(batches):
        yield from zip(*(column.to_pylist() for column in batch.columns))


def word_chunks(
    texts: list[bytes], lower: bool = False, size: int = 1 << 20
) -> Iterator[tuple[int, int, list[bytes], np.ndarray]]:
    """Slices of about ``size`` bytes: first text, end, their words in one list, and where each text's words begin.

    The last array has one entry more than the slice has texts.  ``lower``
    lower-cases A-Z only.
    """
    first, held = 0, 0
    words: list[bytes] = []
    bounds = [0]
    for i, text in enumerate(texts):
        words += text.lower().split() if lower else text.split()
        bounds.append(len(words))
        held += len(text)
        if held >= size:
            yield first, i + 1, words, np.array(bounds)
            first, held, words, bounds = i + 1, 0, [], [0]
    if len(bounds) > 1:
        yield first, len(texts), words, np.array(bounds)


def slices_by_size(texts: list[bytes], size: int) -> Iterator[tuple[int, int]]:
    """First and end of slices of about ``size`` bytes."""
    first = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= size:
            yield first, i + 1
            first, held = i + 1, 0
    if first < len(texts):
        yield first, len(texts)


_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def flat_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All words of the texts in one array of bytes, one space behind each.

    Returns the bytes, where each word starts and stops, and how many words
    precede each text, with the total at the end.
    """
    raw = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    space = _IS_SPACE[raw]
    behind_word = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    keep = ~space
    keep[behind_word] = True
    data = np.where(space, np.uint8(32), raw)[keep]
    stops = np.flatnonzero(data == 32)
    starts = np.concatenate([[0], stops[:-1] + 1])[: len(stops)]
    ends = np.cumsum([0, *(len(t) + 1 for t in texts)])
    return data, starts, stops, np.searchsorted(behind_word, ends, side="right")


def slice_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each slice of ``data``, from one running sum over all bytes."""
    random = np.random.Generator(np.random.PCG64(seed))
    weights = random.integers(0, 2**64, 256, np.uint64)
    step = int(random.integers(0, 2**61)) * 8 + 5
    back = pow(step, -1, 1 << 64)

    def powers(base: int) -> tuple[np.ndarray, np.ndarray]:
        low = np.cumprod(np.array([1, *[base] * 4095], np.uint64))
        high = np.cumprod(np.array([1, *[pow(base, 4096, 1 << 64)] * (len(data) // 4096 + 1)], np.uint64))
        return high, low

    high, low = powers(step)
    sums = np.zeros(len(data) + 1, np.uint64)
    sums[1:] = weights[data]
    for block in range(0, len(data), 4096):
        part = sums[1 + block : 4097 + block]
        part *= low[: len(part)] * high[block // 4096]
    np.cumsum(sums, out=sums)
    high, low = powers(back)
    mixed = (sums[stops] - sums[starts]) * high[starts >> 12] * low[starts & 4095]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0x9E3779B97F4A7C15)
    return mixed ^ (mixed >> np.uint64(29))
