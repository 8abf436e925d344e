"""Conversation repair against a search over all edits; every turn is made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import groupby

from attrsync.llm import conversations as cv


def _cheapest(turns: list[tuple[str, str | None]]) -> tuple[int, str, list[int]]:
    """Cost, edits and kept turns of the best repair, by trying all edits turn by turn."""
    best: dict[str, tuple[int, str]] = {"": (0, "")}
    for role, fault in [*turns, (None, None)]:
        for _ in range(3):
            for roles, (cost, edits) in list(best.items()):
                for new in "ua":
                    offer = (cost + 2, edits + "I")
                    best[roles + new] = min(best.get(roles + new, offer), offer)
        best = {r: b for r, b in best.items() if re.fullmatch("s?(ua)*u?", r)}
        if role is None:
            break
        after: dict[str, tuple[int, str]] = {}
        for roles, (cost, edits) in best.items():
            offers = [(roles, cost + 3, "D")]
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                offers += [(roles + role, cost + extra, "K"), *((roles + new, cost + 2 + extra, "R") for new in "ua")]
            for new, price, edit in offers:
                offer = (price, edits + edit)
                after[new] = min(after.get(new, offer), offer)
        best = after
    return min(b for r, b in best.items() if re.fullmatch("(s?(ua)+)?", r))


def test_cheapest_edits_equal_an_exhaustive_search(spark):
    rnd = random.Random(1)
    rows = []
    for conversation in range(120):
        for turn in range(rnd.randrange(1, 8)):
            role = rnd.choice(["system", "user", "assistant", "user", "assistant", "tool", None])
            text = rnd.choice(["Fine.", "Broken off", "", " \n", None, f"Turn {turn}!", f"Turn {turn} of many"])
            rows.append((conversation, turn * 700 if conversation % 2 else turn, role, text, "extra"))
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string")
    edits, report = cv.repair_conversations(table)
    digests = {int(r.conversation): r for r in cv.digest_conversations(edits).collect()}
    reports = {int(r.conversation): r for r in report.collect()}
    kept = sorted((int(r.conversation), r.stretch, r.place, r.role, r.text) for r in edits.where("edit <> 'D'").collect())
    lines = {c: [f"{role}:{text}" for *_, role, text in g] for c, g in groupby(kept, lambda r: r[0])}
    for conversation, group in groupby(rows, lambda r: r[0]):
        seen, turns, count = set(), [], dict.fromkeys(cv.FAULTS, 0)
        initials = []
        for _, _, role, text, _ in group:
            role, text = role or " ", " " if text is None else text
            fault = None
            if not text.strip():
                fault = "blank"
            elif (role, text) in seen:
                fault = "duplicate"
            elif text.strip()[-1] not in ".!?":
                fault = "truncated"
            seen.add((role, text))
            turns.append((role[0], fault))
            initials.append(role[0])
            if fault:
                count[fault] += 1
        cost, audit = _cheapest(turns)
        got = reports[conversation]
        assert (got.cost, digests[conversation].audit) == (cost, audit), turns
        assert {f: got[f] for f in cv.FAULTS} == count
        assert got.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        repaired = lines.get(conversation, [])
        assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in repaired))
        assert digests[conversation].repaired_sha256 == hashlib.sha256("\n".join(repaired).encode()).hexdigest()


def test_a_long_conversation_is_repaired_in_stretches(spark):
    rnd = random.Random(2)
    turns = [(rnd.choice("ua"), rnd.choice([None, None, None, "truncated", "blank"])) for _ in range(3000)]
    names = {"u": "user", "a": "assistant"}
    texts = {None: "Turn {}.", "truncated": "Turn {}", "blank": ""}
    rows = [(7, i, names[r], texts[f].format(i)) for i, (r, f) in enumerate(turns)]
    edits, report = cv.repair_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    codes = bytes(cv._turn_code(r, f) for r, f in turns)

    def price(audit: str) -> int:
        kept = audit.replace("I", "")
        return sum(cv.COSTS[e] for e in audit) + sum(f == "truncated" and e != "D" for (_, f), e in zip(turns, kept))

    ends = ["".join(cv.cheapest_edits(codes, cv.START, end)) + cv.CLOSING[end] for end in (cv.USER, cv.ASSISTANT)]
    want = min(ends, key=lambda audit: (price(audit), audit))
    assert edits.select("stretch").distinct().count() == 3
    assert cv.digest_conversations(edits).first().audit == want
    assert (report.first().cost, report.first().gaps) == (price(want), 0)


def test_gaps_missing_numbers_repeats_and_empty_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, 2, "user", "Hi."), (1, 2, "user", "Hi."), (1, 6, "assistant", "Yes."), (1, None, "system", "Be kind."),
            (2, None, "user", "x" * 100_000), (None, 1, "user", "")]
    edits, report = cv.repair_conversations(spark.createDataFrame(rows, schema))
    got = {r.conversation: r for r in report.collect()}
    audits = {r.conversation: r.audit for r in cv.digest_conversations(edits).collect()}
    assert audits == {"1": "KKDK", "2": "D", "": "D"}
    assert (got["1"].gaps, got["1"].duplicate, got["1"].cost, got["1"].illegal) == (3, 1, 3, 1)
    assert (got["2"].gaps, got["2"].truncated, got["2"].cost, got[""].blank) == (0, 1, 3, 1)
    edits, report = cv.repair_conversations(spark.createDataFrame([], schema))
    assert edits.count() == report.count() == cv.digest_conversations(edits).count() == 0
