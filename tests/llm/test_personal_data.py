"""Personal data by form, against plain regular expressions, and by context; every value is made up for the tests."""

from __future__ import annotations

import random
import re

from attrsync.llm import personal_data as pd

PLAIN = (
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
)


def _luhn(number: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(number)):
        n = int(digit) * (1 + i % 2)
        total += n - 9 if n > 9 else n
    return total % 10 == 0


def _plain(text: str) -> list[tuple[int, int, int]]:
    def valid(kind: int, value: str) -> bool:
        digits = re.sub(r"[^0-9]", "", value)
        return (
            True,
            all(int(p) <= 255 for p in value.split(".")) if kind == 1 else True,
            16 <= len(digits) <= 19 and _luhn(digits),
            8 <= len(digits) <= 15,
        )[kind]

    return [(k, *m.span()) for k, pattern in enumerate(PLAIN) for m in re.finditer(pattern, text) if valid(k, m.group())]


def test_seeds_equal_plain_regular_expressions():
    rnd = random.Random(3)
    pieces = ["4111 1111 1111 1111", "4111111111111111", "10.0.0.1", "+1 (555) 010-9999", "a.b@c.example", "@", ".", "+", "-", " ", "1", "256",
              "é", "x", "(", "00", "7" * 12, "@d-e.f"]
    for _ in range(4000):
        text = "".join(rnd.choice(pieces) for _ in range(rnd.randrange(12)))
        assert pd.seeds(text) == _plain(text), text


def test_seeds_take_time_in_proportion_to_the_length():
    for unit in ("a", "1", "1 ", "1.", "+1 ", "a@", "a.", "@a", "+"):
        pd.seeds(unit * 300_000)


def test_trusted_contexts_reveal_unusual_forms(spark):
    """"ring Ann" always precedes phone numbers; so "extension" does once those behind both are known; "the" rarely does."""
    rnd = random.Random(4)
    noise = [" ".join(rnd.choice("red blue green the of and".split()) for _ in range(30)) for _ in range(60)]
    usual = [f"{n} Please ring Ann: +1 (555) 010-{i:04d}. the +1 555 011 {i:04d}" for i, n in enumerate(noise)]
    unusual = [f"{noise[0]} please ring Ann 555 010 {i:04d}, é" for i in range(5)] + [f"é Extension 555.010.{i:04d}!" for i in range(5)]
    only_context = ["\u20ac extension 555/010/7777 é", "the 555 010 7777", "ring 24 times, Ann"]
    rows = [*usual, *unusual, *only_context, None, "", "on " * 50_000]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(rows)], "doc_id int, text string, row int").repartition(3)
    found = {r.doc_id: r for r in pd.find_personal_data(table).collect()}
    assert len(found) == len(rows)
    for i, text in enumerate(rows):
        base, added = ([tuple(s) for s in spans] for spans in (found[i].base, found[i].added))
        assert base == _plain(text or "")
        number = re.search(r"555.010.\d{4}", text or "")
        expected = [(3, *number.span())] if number and i >= 60 and not text.startswith("the") else []
        assert added == expected, text


def test_repeated_ids_and_empty_tables(spark):
    table = spark.createDataFrame([(1, "a@b.example"), (1, "x"), (None, "10.0.0.1")], "doc_id long, text string")
    got = pd.find_personal_data(table).select("doc_id", pd.span_list(pd.F.col("base")).alias("spans")).collect()
    assert sorted((r.doc_id or 0, r.spans) for r in got) == [(0, "ip:0:8"), (1, ""), (1, "email:0:11")]
    assert pd.find_personal_data(table.limit(0)).count() == 0
