"""Pack tokenised documents into fixed-length training sequences, best fit first.

Best-fit decreasing places the longest pieces first, each into the fullest
sequence that still has room.  The choice depends only on lengths, and a
sequence holds at most ``capacity`` tokens, so documents of one length are
interchangeable: the whole corpus is packed exactly from one count per length.
Those counts, never the documents, reach the driver; the resulting plan has a
few entries per length at any corpus size, and executors place every piece by
its rank among pieces of its length.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from attrsync.llm.text import binary_texts, small_batches, word_chunks

CACHED_WORDS = 500_000
"""Words whose token ids a task remembers at once; it starts over beyond that."""

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Placement(NamedTuple):
    """``count`` pieces of one length, ``per_sequence`` each into consecutive sequences at one offset."""

    length: int
    first_rank: int
    count: int
    sequence: int
    per_sequence: int
    offset: int


class OpenSequences:
    """Sequences by free room, with a segment tree that finds the tightest room that fits.

    Sequences with equal room are kept as ranges of consecutive ids.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [False] * (2 * self.leaves)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(self.leaves)]

    def _mark(self, room: int, full: bool) -> None:
        node = room + self.leaves
        self.tree[node] = full
        while node > 1:
            node //= 2
            self.tree[node] = self.tree[2 * node] or self.tree[2 * node + 1]

    def add(self, room: int, first: int, count: int) -> None:
        if count and room:
            self.ranges[room].append((first, count))
            self._mark(room, True)

    def take(self, room: int) -> tuple[int, int]:
        taken = self.ranges[room].pop()
        if not self.ranges[room]:
            self._mark(room, False)
        return taken

    def tightest(self, length: int) -> int | None:
        """The smallest room of at least ``length``, in logarithmic time."""
        node = length + self.leaves
        if self.tree[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.tree[node + 1]:
                node += 1
                while node < self.leaves:
                    node = 2 * node if self.tree[2 * node] else 2 * node + 1
                return node - self.leaves
            node //= 2
        return None


def plan_packing(counts: dict[int, int], capacity: int) -> list[Placement]:
    """Best-fit decreasing over ``counts`` (pieces per length): where pieces of each length go."""
    rooms, used, plan = OpenSequences(capacity), 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = rooms.tightest(length)
            if room is None:
                room, first, free = capacity, used, -(-left // (capacity // length))
                used += free
            else:
                first, free = rooms.take(room)
            each = room // length
            whole = min(free, left // each)
            if whole:
                plan.append(Placement(length, rank, whole * each, first, each, capacity - room))
                rooms.add(room - each * length, first, whole)
                rank, left = rank + whole * each, left - whole * each
            if whole < free and left and left < each:
                plan.append(Placement(length, rank, left, first + whole, left, capacity - room))
                rooms.add(room - left * length, first + whole, 1)
                whole, left = whole + 1, 0
            rooms.add(room, first + whole, free - whole)
    return plan


class WordTokens(dict):
    """Token ids of words as packed little-endian 32-bit integers, remembered up to a bound.

    Words never share a token across white space, so a document's ids are its
    words' ids in a row.  Most words are plain letters, perhaps with punctuation
    behind; those go straight to the tokenizer's model, one distinct spelling
    once, because normalising and splitting cost more than the merges.
    """

    LETTERS = re.compile(r"[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u024F]+")
    MARKS = string.punctuation.encode()

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model, self.pieces = self.tokenizer.model, {}
        split, normal = self.tokenizer.pre_tokenizer.pre_tokenize_str, self.tokenizer.normalizer.normalize_str
        latin = (chr(c) for c in range(33, 0x250) if self.LETTERS.fullmatch(chr(c)) or chr(c) in string.punctuation)
        self.as_split = str.maketrans({c: "".join(part for part, _ in split(normal(c))) for c in latin})

    def _piece(self, piece: str) -> bytes:
        """The ids of letters or of punctuation, which the tokenizer does not split further."""
        piece = piece.translate(self.as_split)
        ids = self.pieces.get(piece)
        if ids is None:
            ids = self.pieces[piece] = np.array([t.id for t in self.model.tokenize(piece)], "<u4").tobytes()
        return ids

    def __missing__(self, word: bytes) -> bytes:
        """Learn a word when it is first looked up, starting over when too many are held."""
        if len(self) >= CACHED_WORDS:
            self.clear()
            self.pieces.clear()
        bare = word.rstrip(self.MARKS)
        letters = bare.decode("utf-8", "replace")
        if bare.isalpha() or self.LETTERS.fullmatch(letters):
            ids = self._piece(letters)
            if len(bare) < len(word):
                ids += self._piece(word[len(bare) :].decode())
        else:
            encoded = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False)
            ids = np.array(encoded.ids, "<u4").tobytes()
        self[word] = ids
        return ids


def tokenize_pieces(documents: DataFrame, tokenizer_file: str, capacity: int, end_id: int) -> DataFrame:
    """Each document's token ids plus ``end_id``, cut every ``capacity`` tokens.

    One row per piece: doc_id, piece, start, length and the CRC-32 of its ids,
    then its partition ``part`` and ``local_rank``, its number from 0 among the
    partition's pieces of one length.  ``tokenizer_file`` must be a tokenizer
    that drops white space.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokens, end = WordTokens(tokenizer_file), np.array([end_id], "<u4").tobytes()
        part, seen = TaskContext.get().partitionId(), Counter()
        for batch in small_batches(batches):
            keys, rows = batch.column(0).to_pylist(), []
            for first, last, words, bounds in word_chunks(binary_texts(batch.column(1))):
                ids = list(map(tokens.__getitem__, words))
                for i in range(first, last):
                    data = b"".join(ids[bounds[i - first] : bounds[i - first + 1]]) + end
                    for piece, at in enumerate(range(0, len(data), 4 * capacity)):
                        ids_here = data[at : at + 4 * capacity]
                        length = len(ids_here) // 4
                        rows.append((keys[i], piece, at // 4, length, zlib.crc32(ids_here), part, seen[length]))
                        seen[length] += 1
            columns = list(zip(*rows)) or [()] * 7
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "part", "local_rank"],
            )

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(pieces, f"{PIECES}, part int, local_rank long")


def pack_documents(
    documents: DataFrame, tokenizer_file: str, capacity: int = 4096, end_id: int = 1
) -> DataFrame:
    """Put every document's tokens into sequences of at most ``capacity`` tokens.

    Returns doc_id, piece, start, length and ids_crc32 of every piece with its
    ``sequence_id`` and ``offset``; the pieces of a sequence lie side by side from offset 0.  A
    NULL or empty text is its end token alone, repeated rows are packed once
    each, and an empty table gives an empty result.
    """
    pieces = tokenize_pieces(documents, tokenizer_file, capacity, end_id).checkpoint()
    per_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    lengths = {r.length: r.n for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    before = W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    first_ranks = per_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_rank"))
    plan = np.array(plan_packing(lengths, capacity), np.int64).reshape(-1, 6)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.lexsort((plan[:, 1], plan[:, 0]))
        table = plan[order]
        widest = int(table[:, 1].max(initial=0)) + 1
        keys = table[:, 0] * widest + table[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            row = table[np.searchsorted(keys, length * widest + np.minimum(rank, widest - 1), side="right") - 1]
            nth = rank - row[:, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(row[:, 3] + nth // row[:, 4]), pa.array(row[:, 5] + nth % row[:, 4] * length)],
                [*batch.schema.names[:5], "sequence_id", "offset"],
            )

    ranked = pieces.join(first_ranks, ["length", "part"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("first_rank") + F.col("local_rank")).alias("rank")
    )
    return ranked.mapInArrow(place, f"{PIECES}, sequence_id long, offset long")
