"""Find personal data: by its form, and by the words that such data stands behind.

E-mail addresses, IP addresses, card and phone numbers of the usual form are seeds.  The one or two words before
a seed are a pattern.  A pattern is trusted by how often something it precedes is known to be of a
kind, out of all its occurrences in the corpus, so that "call" can earn trust and "the" cannot.  Numbers and
addresses of unusual form behind trusted patterns become known too, and support further patterns in the next round.

Spark holds the graph of patterns and values as a table and scores it by joins.  The texts are read twice: for
everything that looks like an identifier, and to count how often the patterns occur at all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attrsync.llm.text import binary_texts, flat_words, slice_hashes, slices_by_size, small_batches

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 3
TRUSTED_FROM = 0.5
"""Share of a pattern's occurrences that known values must follow."""

LEAST_VALUES = 3
"""Different known values that a pattern needs."""

MOST_BETWEEN = 4
"""Bytes other than letters that may stand between a pattern and a value."""

PART_BYTES = 1 << 20
FILTER_BITS = 23

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ANY_DOMAIN = re.compile(r"@[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?")
_ANY_NUMBER = re.compile(r"(?<![0-9])[0-9](?:[ ()./-]{0,3}[0-9]){6,}+")
"""Seven digits or more, whatever is used to group them."""

_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def _passes_luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _addresses(text: str, domain: re.Pattern) -> Iterator[tuple[int, int, int]]:
    """Everything with an @: a name, as long as it can be, before each match of ``domain``."""
    done = 0
    for match in domain.finditer(text) if "@" in text else ():
        start = match.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            done = match.end()
            yield 0, start, done


def _is_byte(digits: str) -> bool:
    digits = digits.lstrip("0")
    return len(digits) < 3 or (len(digits) == 3 and int(digits) <= 255)


def seeds(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, stop) of everything of the usual form, ordered by kind and start.

    Each kind is searched from left to right without overlaps; a match that fails its check is dropped.
    Time is in proportion to the length of the text.
    """
    found = list(_addresses(text, _DOMAIN))
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(map(_is_byte, m.group().split(".")))]
    for match in _CARD.finditer(text):
        digits = _digits(match.group()) if match.end() - match.start() < 38 else ""
        if 16 <= len(digits) <= 19 and _passes_luhn(digits):
            found.append((2, *match.span()))
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m.group())) <= 15]
    return found


def _unusual(text: str, usual: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Possible values of unusual form that overlap no usual one; a number is offered as every kind it may be."""
    covered = sorted((start, stop) for _, start, stop in usual)
    offers = list(_addresses(text, _ANY_DOMAIN))
    for match in _ANY_NUMBER.finditer(text):
        digits, points = len(_digits(match.group())), match.group().count(".")
        offers += [(k, *match.span()) for k, fits in ((1, points == 3), (2, 12 <= digits <= 19), (3, digits <= 15)) if fits]
    return [(k, start, stop) for k, start, stop in offers if not any(a < stop and start < b for a, b in covered)]


def _contexts(text: str, start: int) -> list[bytes]:
    """The last word before ``start`` and the last two, lower-cased, if little else stands between."""
    before = text[max(0, start - 200) : start].encode().translate(_LETTERS)
    words = before.split()
    if not words or len(before) - len(before.rstrip()) > MOST_BETWEEN or (start > 200 and len(words) < 3):
        return []
    return [words[-1], b" ".join(words[-2:])][: len(words)]


def _hashes(values: list[bytes]) -> np.ndarray:
    data = np.frombuffer(b"".join(values) + b" ", np.uint8)
    stops = np.cumsum([len(v) for v in values], dtype=np.int64)
    starts = stops - np.array([len(v) for v in values], np.int64)
    return slice_hashes(data, starts, stops).view(np.int64)


_MENTION = "struct<kind: int, start: int, stop: int, seed: boolean, value: long, patterns: array<long>>"


def find_mentions(documents: DataFrame) -> DataFrame:
    """(doc_id, mentions) per document: all seeds, and whatever may be a value of unusual form behind a word."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = pa.struct(
            [("kind", pa.int32()), ("start", pa.int32()), ("stop", pa.int32()), ("seed", pa.bool_()), ("value", pa.int64()), ("patterns", pa.list_(pa.int64()))]
        )
        for batch in small_batches(batches):
            found, values, contexts = [], [], []
            for text in batch.column(1).to_pylist():
                own = []
                if text:
                    usual = seeds(text)
                    for seed, (kind, start, stop) in [*((True, s) for s in usual), *((False, s) for s in _unusual(text, usual))]:
                        context = _contexts(text, start)
                        if seed or context:
                            value = text[start:stop]
                            values.append(f"{kind}{value.lower() if kind == 0 else _digits(value)}".encode())
                            contexts += context
                            own.append((kind, start, stop, seed, len(context)))
                found.append(own)
            value, pattern = iter(_hashes(values).tolist()), iter(_hashes(contexts).tolist())
            mentions = [
                [(k, s, e, seed, next(value), [next(pattern) for _ in range(n)]) for k, s, e, seed, n in own] for own in found
            ]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(mentions, pa.list_(kinds))], ["doc_id", "mentions"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        scan, f"doc_id {id_type}, mentions array<{_MENTION}>"
    )


def _count_patterns(documents: DataFrame, patterns: DataFrame) -> DataFrame:
    """How often each ``pattern`` occurs in all texts: (pattern, occurrences).

    A bit field of fixed size tells tasks which words are worth counting; a join then drops those that only share a bit.
    """
    words = patterns.groupBy(F.expr(f"shiftright(pattern & {(1 << FILTER_BITS) - 1}L, 6)").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(pattern & 63 as int)))").alias("bits")
    )
    field = np.zeros(1 << FILTER_BITS - 6, np.int64)
    marked = words.toPandas()
    field[marked["word"].to_numpy(np.int64)] = marked["bits"].to_numpy(np.int64)
    wanted = field.view(np.uint8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [t.translate(_LETTERS) for t in binary_texts(batch.column(0))]
            for first, last in slices_by_size(texts, PART_BYTES):
                data, starts, stops, bounds = flat_words(texts[first:last])
                follows = np.ones(len(starts), bool)
                follows[bounds[bounds < len(starts)]] = False
                second = np.flatnonzero(follows)
                hashes = np.concatenate([slice_hashes(data, starts, stops), slice_hashes(data, starts[second - 1], stops[second])])
                bits = (hashes & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)
                key, n = np.unique(hashes[wanted[bits >> 3] >> (bits & 7) & 1 == 1], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(n)], ["pattern", "n"])

    counted = documents.select(F.col("text").cast("string")).mapInArrow(count, "pattern long, n long")
    return counted.groupBy("pattern").agg(F.sum("n").alias("occurrences")).join(patterns, "pattern", "left_semi")


def trusted_patterns(documents: DataFrame, mentions: DataFrame) -> DataFrame:
    """(pattern, kind, trust) of every pattern that reliably precedes values of a kind.

    ``mentions`` has a row per mention.  Each round scores patterns by their known values, then
    values by their best pattern.  A value counts with its own score, a seed with 1.
    """
    edges = (
        mentions.select("kind", "value", "seed", F.explode(F.array_distinct("patterns")).alias("pattern"))
        .groupBy("kind", "pattern", "value")
        .agg(F.count("*").alias("n"), F.max("seed").alias("seed"))
    )
    enough = edges.groupBy("kind", "pattern").agg(F.count("*").alias("values"), F.sum("n").alias("n"))
    enough = enough.where(F.col("values") >= LEAST_VALUES).checkpoint()
    totals = _count_patterns(documents, enough.select("pattern").distinct())
    # Even with all its values known, a pattern cannot be trusted beyond this share.
    hopeful = enough.join(totals, "pattern").where(F.col("n") >= TRUSTED_FROM * F.col("occurrences"))
    edges = edges.join(hopeful.select("kind", "pattern", "occurrences"), ["kind", "pattern"]).checkpoint()
    known = edges.where("seed").select("kind", "value", F.lit(1.0).alias("score")).distinct()
    trusted = None
    for _ in range(ROUNDS):
        trusted = (
            edges.join(known, ["kind", "value"])
            .groupBy("kind", "pattern", "occurrences")
            .agg(F.count("*").alias("values"), F.sum(F.col("n") * F.col("score")).alias("weight"))
            .select("kind", "pattern", "values", F.least(F.lit(1.0), F.col("weight") / F.col("occurrences")).alias("trust"))
            .where((F.col("values") >= LEAST_VALUES) & (F.col("trust") >= TRUSTED_FROM))
            .drop("values")
            .checkpoint()
        )
        scored = edges.join(trusted, ["kind", "pattern"]).select("kind", "value", F.when(F.col("seed"), 1.0).otherwise(F.col("trust")).alias("score"))
        known = known.where("score = 1.0").union(scored).groupBy("kind", "value").agg(F.max("score").alias("score"))
    return trusted


def find_personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, base, added) per document: arrays of (kind, start, stop) in code points, by kind and start.

    ``base`` holds what has the usual form, ``added`` what only its context gives away; where a number may be of
    several kinds, the kind with the most trusted pattern counts.  NULL and empty texts have two empty arrays.  Rows that
    share an id, or have none, stay rows of their own.
    """
    found = find_mentions(documents).checkpoint().withColumn("row", F.monotonically_increasing_id())
    mentions = found.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    trusted = trusted_patterns(documents, mentions)
    unusual = mentions.where(~F.col("seed")).withColumn("pattern", F.explode("patterns"))
    best = (
        unusual.join(trusted, ["kind", "pattern"])
        .groupBy("row", "start", "stop")
        .agg(F.max_by("kind", F.struct("trust", -F.col("kind"))).alias("kind"))
    )
    span = F.struct("kind", "start", "stop")
    added = best.groupBy("row").agg(F.sort_array(F.collect_list(span)).alias("added"))
    nothing = F.array().cast("array<struct<kind: int, start: int, stop: int>>")
    usual = F.filter("mentions", lambda m: m["seed"])
    base = F.transform(usual, lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["stop"].alias("stop")))
    return found.join(added, "row", "left").select("doc_id", base.alias("base"), F.coalesce("added", nothing).alias("added"))


def span_list(spans: Column) -> Column:
    """Spans as text, ``kind:start:stop`` by kind and start, separated by commas."""
    name = F.array(*map(F.lit, KINDS))
    as_text = F.transform(F.sort_array(spans), lambda s: F.concat_ws(":", F.get(name, s["kind"]), s["start"], s["stop"]))
    return F.array_join(as_text, ",")
