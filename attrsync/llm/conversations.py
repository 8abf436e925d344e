"""Repair the turn structure of conversations with the cheapest edits.

A well-formed conversation is an optional system turn, then user and assistant in
turn, the assistant last; an empty one is well-formed too.  Turns may be kept,
given the role user or assistant, deleted or inserted.  Blank and repeated
turns must go; keeping a turn that breaks off costs a little.

Only four states matter between two turns: what came last.  A vector of four
costs therefore says all about one side of a cut.  Vectors from the start and
from the end meet in the middle of a stretch of turns, the best crossing is
fixed, and both halves are solved alike, so that no table over all turns is kept.
Of equally cheap repairs, the one whose edits come first in ASCII order is taken;
each forward vector ranks its four states by that.

A long conversation is cut into stretches of ``STRETCH`` turn numbers, which Spark
spreads over tasks: a first pass sums up each stretch, a short walk over the sums fixes the
states between stretches, and a second pass repairs each stretch on its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from attrsync.llm.text import records

STRETCH = 1024
"""Turn numbers that are repaired by one task at a time."""

SPACE = " \t\n\x0b\x0c\r"
FAULTS = ("blank", "duplicate", "truncated")

COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
"""Cost of the edits keep, rerole, delete and insert."""

CUT_OFF_COST = 1
"""What a turn that breaks off adds unless it is deleted."""

START, SYSTEM, USER, ASSISTANT = range(4)
ROLE_OF = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
NAMES = {USER: "user", ASSISTANT: "assistant"}
CLOSING = {START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
"""Insertions that complete a conversation after its last turn."""

NEVER = 1 << 40
SOUND, CUT_OFF, MUST_GO = range(3)


def _next_role(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _ways(role: int, fault: int) -> list[list[tuple[int, int, str]]]:
    """Per state before a turn: (state after it, cost, edits) of the best way to each state after it."""
    out = []
    for before in range(4):
        best: dict[int, tuple[int, str]] = {}
        state, inserted = before, ""
        for _ in range(4):
            options = [(state, COSTS["D"], "D")]
            if fault != MUST_GO:
                extra = CUT_OFF_COST if fault == CUT_OFF else 0
                wanted = _next_role(state)
                if role == wanted or (role == SYSTEM and state == START):
                    options.append((role, COSTS["K"] + extra, "K"))
                options.append((wanted, COSTS["R"] + extra, "R"))
            for after, cost, edit in options:
                offer = (cost + COSTS["I"] * len(inserted), inserted + edit)
                best[after] = min(best.get(after, offer), offer)
            state, inserted = _next_role(state), inserted + "I"
        out.append([(after, cost, edits) for after, (cost, edits) in best.items()])
    return out


WAYS = [_ways(role, fault) for role in range(4) for fault in range(3)]
"""By turn code, which is three times the role (0: any other) plus the fault."""

_forward_seen: dict = {}
_backward_seen: dict = {}


def _ranked(offers: list[tuple]) -> tuple[int, tuple]:
    """The cheapest, then ASCII-least of (cost, rank, edits, state) per state: lowest cost, and (cost above it, rank) per state."""
    best: dict[int, tuple] = {}
    for offer in offers:
        best[offer[3]] = min(best.get(offer[3], offer), offer)
    low = min(offer[0] for offer in best.values())
    order = sorted(best.values(), key=lambda offer: offer[1:3])
    rank = {offer[3]: i for i, offer in enumerate(order)}
    return low, tuple((best[s][0] - low, rank[s]) if s in best else (NEVER, 4) for s in range(4))


def _forward(vector: tuple, code: int) -> tuple[int, tuple]:
    """Costs and ranks of the four states after one more turn, and how much all of them rose."""
    found = _forward_seen.get((vector, code))
    if found is None:
        offers = [
            (cost + more, rank, edits, after)
            for before, (cost, rank) in enumerate(vector)
            if cost < NEVER
            for after, more, edits in WAYS[code][before]
        ]
        found = _forward_seen[vector, code] = _ranked(offers)
    return found


def _backward(costs: tuple, code: int) -> tuple:
    """What it costs from each state before a turn to reach the goal, up to a constant."""
    found = _backward_seen.get((costs, code))
    if found is None:
        reach = [min(min(more + costs[after] for after, more, _ in ways), NEVER) for ways in WAYS[code]]
        low = min(reach)
        found = _backward_seen[costs, code] = tuple(c - low if c < NEVER else NEVER for c in reach)
    return found


def _only(state: int) -> tuple:
    return tuple((0, 0) if s == state else (NEVER, 4) for s in range(4))


def cheapest_edits(codes: bytes, enter: int, leave: int) -> list[str]:
    """Per turn, the edits from the state ``enter`` before the turns to ``leave`` behind them."""
    found: list[str] = []
    open_parts = [(0, len(codes), enter, leave)]
    while open_parts:
        first, end, before, after = open_parts.pop()
        if end - first == 1:
            found.append(next(edits for state, _, edits in WAYS[codes[first]][before] if state == after))
        elif end > first:
            middle = (first + end) // 2
            ahead = _only(before)
            for code in codes[first:middle]:
                ahead = _forward(ahead, code)[1]
            behind = tuple(0 if s == after else NEVER for s in range(4))
            for code in reversed(codes[middle:end]):
                behind = _backward(behind, code)
            crossing = min(range(4), key=lambda s: (ahead[s][0] + behind[s], ahead[s][1]))
            open_parts += [(middle, end, crossing, after), (first, middle, before, crossing)]
    return found


def _turn_code(initial: str, fault: str | None) -> int:
    return 3 * ROLE_OF.get(initial, 0) + (SOUND if fault is None else CUT_OFF if fault == "truncated" else MUST_GO)


def find_faults(turns: DataFrame) -> DataFrame:
    """The turns with their ``fault``: blank, duplicate (role and text came before), truncated, or NULL.

    A turn has the first fault of this list that applies.  It is truncated if its last character other than
    white space is none of ``.!?``.  NULL roles and texts count as one space.
    """
    rows = turns.select(
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conversation"),
        F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"),
    )
    before = Window.partitionBy("conversation", "role", "mark").orderBy(F.col("turn").asc_nulls_first())
    last = F.substring(F.rtrim(F.col("text"), F.lit(SPACE)), -1, 1)
    fault = (
        F.when(F.col("last") == "", "blank")
        .when(F.col("copy") > 1, "duplicate")
        .when(~F.col("last").isin(".", "!", "?"), "truncated")
    )
    marked = rows.withColumn("mark", F.unhex(F.sha2(F.col("text").cast("binary"), 256))).withColumn("last", last)
    return marked.withColumn("copy", F.row_number().over(before)).withColumn("fault", fault)


def _stretches(turns: DataFrame) -> DataFrame:
    """Turns with their faults and stretch; turns without a number form a stretch of their own.

    Texts that must go are left out, so that masses of repeated turns weigh little.
    """
    must_go = F.col("fault").isin("blank", "duplicate")
    return find_faults(turns).select(
        "conversation",
        F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(1 << 62))).cast("long").alias("stretch"),
        "turn",
        "role",
        "mark",
        "copy",
        "fault",
        F.when(must_go.isNull() | ~must_go, F.col("text")).alias("text"),
    )


IN_STRETCH = ("conversation", "stretch", "turn", "role", "mark", "copy")
_SUMMARY = (
    "conversation string, stretch long, turns long, blank long, duplicate long, truncated long, illegal long, "
    "first_turn long, last_turn long, numbers long, opens string, closes string, costs array<long>, ranks array<long>"
)


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per stretch: what is wrong with it, and the way from each state before it to each behind it."""
    rows = []
    for (conversation, stretch), turns in groupby(records(batches), lambda r: r[:2]):
        vectors, shifts = [_only(state) for state in range(4)], [0] * 4
        count = dict.fromkeys(FAULTS, 0)
        n = illegal = numbers = 0
        opens = last = first_turn = last_turn = None
        for _, _, turn, initial, fault in turns:
            if fault:
                count[fault] += 1
            illegal += last is not None and last + initial not in ("su", "ua", "au")
            opens, last, n = initial if opens is None else opens, initial, n + 1
            if turn is not None and turn != last_turn:
                first_turn, last_turn, numbers = turn if first_turn is None else first_turn, turn, numbers + 1
            code = _turn_code(initial, fault)
            for state in range(4):
                more, vectors[state] = _forward(vectors[state], code)
                shifts[state] += more
        costs = [shift + cost if cost < NEVER else NEVER for shift, v in zip(shifts, vectors) for cost, _ in v]
        ranks = [rank for v in vectors for _, rank in v]
        rows.append((conversation, stretch, n, *count.values(), illegal, first_turn, last_turn, numbers, opens, last, costs, ranks))
        if len(rows) == 1000:
            yield _batch(rows, _SUMMARY)
            rows = []
    if rows:
        yield _batch(rows, _SUMMARY)


_TYPES = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "array<long>": pa.list_(pa.int64())}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    arrays = [pa.array(column, _TYPES[kind]) for column, (_, kind) in zip(zip(*rows), fields)]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


def _fix_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Walk over a conversation's stretches and fix the states between them; also count faulty neighbours across cuts."""
    schema = f"{_SUMMARY}, enter int, leave int, cost long, closing string"
    rows = []
    for _, group in groupby(records(batches), lambda r: r[0]):
        stretches = list(group)
        total, vector, came_from = 0, _only(START), []
        for row in stretches:
            costs, ranks = row[-2:]
            offers = [
                (cost + costs[4 * before + after], rank, ranks[4 * before + after], after, before)
                for before, (cost, rank) in enumerate(vector)
                for after in range(4)
                if cost < NEVER and costs[4 * before + after] < NEVER
            ]
            came_from.append({after: min(o for o in offers if o[3] == after)[4] for after in {o[3] for o in offers}})
            more, vector = _ranked(offers)
            total += more
        closing = {s: COSTS["I"] * len(CLOSING[s]) for s in range(4)}
        leave = min(range(4), key=lambda s: (vector[s][0] + closing[s], vector[s][1]))
        cost, end = total + vector[leave][0] + closing[leave], CLOSING[leave]
        for i in reversed(range(len(stretches))):
            row, enter = list(stretches[i]), came_from[i][leave]
            row[6] += i > 0 and stretches[i - 1][11] + row[10] not in ("su", "ua", "au")
            rows.append((*row, enter, leave, cost if i == 0 else 0, end))
            leave, end = enter, ""
        if len(rows) >= 1000:
            yield _batch(rows, schema)
            rows = []
    if rows:
        yield _batch(rows, schema)


def plan_repairs(stretches: DataFrame) -> DataFrame:
    """One row per stretch with its faults, its share of the repair's cost, and the states around it."""
    sums = (
        stretches.drop("text")
        .repartition("conversation", "stretch")
        .sortWithinPartitions(*IN_STRETCH)
        .select("conversation", "stretch", "turn", F.substring("role", 1, 1).alias("initial"), "fault")
        .mapInArrow(_sum_up, _SUMMARY)
    )
    return (
        sums.repartition("conversation")
        .sortWithinPartitions("conversation", "stretch")
        .mapInArrow(_fix_states, f"{_SUMMARY}, enter int, leave int, cost long, closing string")
    )


_EDITS = "conversation string, stretch long, place long, edit string, turn long, role string, text string"


def _edit_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply the cheapest edits to each stretch, whose first row tells the states around it."""
    rows: list[tuple] = []
    for (conversation, stretch), group in groupby(records(batches), lambda r: r[:2]):
        enter, leave, closing = next(group)[6:]
        turns = [r[2:6] for r in group]
        edits = cheapest_edits(bytes(_turn_code(role[:1], fault) for _, role, fault, _ in turns), enter, leave)
        state, place = enter, 0
        for own, (turn, role, _, text) in zip([*edits, closing], [*turns, (None,) * 4]):
            for edit in own:
                if edit in "IR":
                    state = _next_role(state)
                    role_now = NAMES[state]
                else:
                    role_now = role
                    state = state if edit == "D" else ROLE_OF[role[0]]
                inserted = edit == "I"
                rows.append((conversation, stretch, place, edit, None if inserted else turn, role_now, "" if inserted else text))
                place += 1
        if len(rows) >= 1000:
            yield _batch(rows, _EDITS)
            rows = []
    if rows:
        yield _batch(rows, _EDITS)


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edits that make every conversation well-formed at the least cost, and a report per conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.  Turns follow their
    number, those without one first, equal numbers by role, then in a fixed order with equal texts together.  The edits have one row per turn
    kept (K), given another role (R), deleted (D, without its text) or inserted (I), ordered by ``stretch`` and
    ``place`` within a ``conversation`` (the id as text, empty for NULL); without the rows D they are the repaired conversations.

    The report counts blank, duplicate and truncated turns, neighbours whose roles do not fit (``illegal``),
    missing turn numbers (``gaps``) and the ``cost`` of the edits.  An empty table gives two empty results.
    """
    stretches = _stretches(turns)
    plan = plan_repairs(stretches).checkpoint()
    states = plan.select("conversation", "stretch", "enter", "leave", "closing")
    edits = (
        stretches.withColumn("is_turn", F.lit(True))
        .unionByName(states.withColumn("is_turn", F.lit(False)), allowMissingColumns=True)
        .repartition("conversation", "stretch")
        .sortWithinPartitions("conversation", "stretch", "is_turn", *IN_STRETCH[2:])
        .select("conversation", "stretch", "turn", "role", "fault", "text", "enter", "leave", "closing")
        .mapInArrow(_edit_turns, _EDITS)
    )
    gaps = F.max("last_turn") - F.min("first_turn") + 1 - F.sum("numbers")
    report = plan.groupBy("conversation").agg(
        F.coalesce(gaps, F.lit(0)).alias("gaps"), *[F.sum(c).alias(c) for c in (*FAULTS, "illegal", "cost")]
    )
    return edits, report


def digest_conversations(edits: DataFrame) -> DataFrame:
    """(conversation, audit, repaired_sha256): the edits' letters, and the digest of the repaired lines ``role:text``.

    Each conversation streams through one digest, so that none is ever held as a whole.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for conversation, group in groupby(records(batches), lambda r: r[0]):
            audit, state, line_break = [], hashlib.sha256(), b""
            for _, edit, role, text in group:
                audit.append(edit)
                if edit != "D":
                    state.update(line_break + f"{role}:{text}".encode())
                    line_break = b"\n"
            rows.append((conversation, "".join(audit), state.hexdigest()))
            if len(rows) == 1000:
                yield _batch(rows, "conversation string, audit string, repaired_sha256 string")
                rows = []
        if rows:
            yield _batch(rows, "conversation string, audit string, repaired_sha256 string")

    lines = edits.select("conversation", "edit", "role", "text", "stretch", "place")
    return (
        lines.repartition("conversation")
        .sortWithinPartitions("conversation", "stretch", "place")
        .select("conversation", "edit", "role", "text")
        .mapInArrow(digest, "conversation string, audit string, repaired_sha256 string")
    )
