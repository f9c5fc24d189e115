"""Repairing the order of speakers in conversations by alignment with a grammar.

A sound conversation alternates: perhaps a system turn, then user and
assistant turns in pairs.  The turns of a conversation are aligned with the
alternating strings of every length that can still be the cheapest, by the
Wagner-Fischer recurrence.  All these strings end alike, so the costs are
counted from the end and one table serves them all.  The cost of a quick
repair bounds the table to a band around its diagonal (Ukkonen), and the
repairs read back from the lengths of equal cost are compared.

A turn may be kept (``K``, costs 0), given to the user or the assistant (``R``,
2) or deleted (``D``, 3); an empty turn of either may be inserted (``I``, 2).
Blank and repeated turns must be deleted, and a truncated turn that stays
costs 1 more.  Among the cheapest repairs, the one whose letters come first in
ASCII order is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import groupby, islice
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Most turns aligned at once; longer conversations are aligned part by part.
PART = 60
ROLES = {"u": "user", "a": "assistant"}
OTHER = {"u": "a", "a": "u"}
#: What has been said so far: nothing, only a system turn, last the user, last the assistant.
NOTHING, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
COMPLETE = (NOTHING, ASSISTANT)
FAR = 1 << 60
EDITS = "conv_id long, edit string, turn long, old_role string, role string, text string, fault string"


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of Arrow batches, one after another."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def in_batches(run: Callable[[Iterator], Iterator[tuple]], columns: str, size: int = 2000) -> Callable:
    """``run``, whose rows are gathered into Arrow batches with the given columns."""
    kinds = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in (column.split(" ") for column in columns.split(", "))])

    def gathered(batches):
        rows = run(batches)
        while some := list(islice(rows, size)):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)

    return gathered


class Turn(NamedTuple):
    """What the alignment needs of a turn: its role's initial, whether it must go, the cost of leaving it."""

    initial: str
    unfit: bool
    extra: int


class Repair(NamedTuple):
    """A cost and the letters of the edits; the smaller one is better."""

    cost: int
    letters: str


def expected(state: str) -> str:
    """Who speaks next."""
    return "a" if state == USER else "u"


def quick_cost(turns: list[Turn], state: str, end: str) -> int:
    """The cost of a simple repair that ends with ``end``: insert whoever is missing, never look ahead."""
    cost = 0
    for turn in turns:
        if turn.unfit:
            cost += 3
            continue
        cost += turn.extra
        if turn.initial == "s" and state == NOTHING:
            state = SYSTEM
        elif turn.initial == expected(state):
            state = turn.initial
        else:
            cost += 2
            state = turn.initial if turn.initial in ROLES else expected(state)
    return cost + (0 if state == end else 2 if expected(state) == end else 4)


def alignment_costs(turns: list[Turn], end: str, limit: int) -> list[dict[int, int]]:
    """For every place i and count k, the cost of turning ``turns[i:]`` into k alternating turns up to ``end``.

    Costs above ``limit`` are left out.
    """
    n = len(turns)
    costs = [{} for _ in turns] + [{k: 2 * k for k in range(limit // 2 + 1)}]
    for i in range(n - 1, -1, -1):
        turn, below, row = turns[i], costs[i + 1], costs[i]
        for k in range(max(0, n - i - limit // 3), n - i + limit // 2 + 1):
            cost = min(below.get(k, FAR) + 3, row.get(k - 1, FAR) + 2)
            if not turn.unfit:
                role = end if k % 2 else OTHER[end]
                cost = min(cost, below.get(k - 1, FAR) + turn.extra + (0 if turn.initial == role else 2))
            if cost <= limit:
                row[k] = cost
    return costs


def read_back(turns: list[Turn], costs: list[dict[int, int]], i: int, k: int) -> str:
    """The first letters in ASCII order that reach the cost of ``turns[i:]`` and k."""
    letters = []
    while i < len(turns) or k:
        cost = costs[i][k]
        if i < len(turns) and costs[i + 1].get(k, FAR) + 3 == cost:
            letters.append("D")
            i += 1
        elif k and costs[i].get(k - 1, FAR) + 2 == cost:
            letters.append("I")
            k -= 1
        else:
            letters.append("K" if costs[i + 1][k - 1] + turns[i].extra == cost else "R")
            i, k = i + 1, k - 1
    return "".join(letters)


def best_repair(turns: list[Turn], state: str, end: str) -> Repair | None:
    """The best repair that leads from ``state`` to ``end``, if there is any."""
    n = len(turns)
    if end in (NOTHING, SYSTEM):
        found = [Repair(3 * n, "D" * n)] if state == end else []
        if (state, end) == (NOTHING, SYSTEM):
            for i, turn in enumerate(turns):
                if turn.initial == "s" and not turn.unfit:
                    found.append(Repair(3 * (n - 1) + turn.extra, "D" * i + "K" + "D" * (n - 1 - i)))
        return min(found, default=None)
    limit = quick_cost(turns, state, end)
    costs = alignment_costs(turns, end, limit)
    # (letters so far, their cost, next turn, who speaks next)
    starts = [("", 0, 0, expected(state))]
    if state == NOTHING:
        for i in range(min(n, limit // 3 + 1)):
            if turns[i].initial == "s" and not turns[i].unfit:
                starts.append(("D" * i + "K", 3 * i + turns[i].extra, i + 1, "u"))
    lengths = []
    for letters, cost, i, first in starts:
        for k, rest in costs[i].items():
            if (k and first == (end if k % 2 else OTHER[end])) or (not k and not letters and state == end):
                lengths.append((cost + rest, letters, i, k))
    least = min(length[0] for length in lengths)
    return Repair(least, min(letters + read_back(turns, costs, i, k) for cost, letters, i, k in lengths if cost == least))


def _edited(turns: list[tuple], letters: str, state: str) -> tuple[list[tuple], str]:
    """The rows that the letters make of some turns, and the state after them."""
    rows, left = [], iter(turns)
    for letter in letters:
        turn, role, text, fault = (None, None, "", None) if letter == "I" else next(left)
        new = role if letter == "K" else None if letter == "D" else ROLES[expected(state)]
        if new is not None:
            state = new[:1]
        rows.append((letter, turn, role, new, text, fault))
    return rows, state


def repaired(turns: Iterator[tuple]) -> Iterator[tuple]:
    """(letter, turn, old role, new role, text, fault) of each edit of one conversation.

    A long conversation is taken in parts.  For each state after a part the
    best repair so far is known; turns are held until all of these agree on
    what becomes of them.
    """
    open_, held, state = {NOTHING: Repair(0, ())}, [], NOTHING
    part = list(islice(turns, PART))
    while part:
        following = list(islice(turns, PART))
        facts = [Turn((role or "")[:1], fault in ("blank", "duplicate"), int(fault == "truncated")) for _, role, _, fault in part]
        ways = {}
        for end in (NOTHING, SYSTEM, USER, ASSISTANT) if following else COMPLETE:
            for begin, before in open_.items():
                more = best_repair(facts, begin, end)
                if more:
                    way = Repair(before.cost + more.cost, (*before.letters, more.letters))
                    if end not in ways or (way.cost, "".join(way.letters)) < (ways[end].cost, "".join(ways[end].letters)):
                        ways[end] = way
        if not following:
            best = min(ways.values(), key=lambda way: (way.cost, "".join(way.letters)))
            ways = {ASSISTANT: best}
        open_ = ways
        held.append(part)
        while held and len({way.letters[0] for way in open_.values()}) == 1:
            rows, state = _edited(held.pop(0), next(iter(open_.values())).letters[0], state)
            yield from rows
            open_ = {end: Repair(way.cost, way.letters[1:]) for end, way in open_.items()}
        part = following


def _fault(text: Column, again: Column) -> Column:
    return (
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(again, "duplicate")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired turns of all conversations (conv_id, turn, role, text), edit by edit.

    edit: the letter of the edit; turn, old_role and text: those of the turn
    as it was, null, null and empty where one is inserted; role: the role
    after the repair, null where the turn is deleted; fault: blank, duplicate
    (role and text were said before), truncated (no final ``.``, ``!`` or
    ``?``) or null.  Each conversation's rows follow one another in one
    partition, in the order in which they are read.

    Turns are ordered by turn, null first, then by role and text, so the order
    of the input doesn't matter.  A null text counts as empty, a null role as
    one without initial, and null conversation ids as one conversation.  An
    empty table gives an empty one.  Texts are taken whole; other columns are
    ignored.
    """
    # One shuffle serves the search for repeated turns and the alignment.
    said = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    ordered = (
        turns.select("conv_id", F.col("turn").cast("long"), "role", F.coalesce("text", F.lit("")).alias("text"))
        .repartition("conv_id")
        .withColumn("fault", _fault(F.col("text"), F.row_number().over(said) > 1))
        .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    )

    def run(batches):
        for conv_id, rows in groupby(rows_of(batches), itemgetter(0)):
            yield from ((conv_id, *row) for row in repaired(row[1:] for row in rows))

    return ordered.mapInArrow(in_batches(run, EDITS), EDITS)


def repair_digests(edits: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for every conv_id of ``conversations``, from the edits of ``repaired_turns``.

    gaps: turn numbers missing between the first and the last; blank,
    duplicate, truncated: turns with that fault; illegal: neighbouring turns
    whose roles may not follow each other; cost; audit: the letters of the
    edits; repaired_sha256: of the lines ``role:text`` after the repair.  A
    conversation without turns has zeros and empty texts.
    """
    out = (
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
        "cost long, audit string, repaired_sha256 string"
    )

    def run(batches):
        for conv_id, rows in groupby(rows_of(batches), itemgetter(0)):
            count = dict.fromkeys(("blank", "duplicate", "truncated", None), 0)
            gaps = illegal = cost = 0
            letters, digest, last, before, lines = [], hashlib.sha256(), None, None, 0
            for _, letter, turn, old_role, role, text, fault in rows:
                letters.append(letter)
                cost += {"K": 0, "R": 2, "D": 3, "I": 2}[letter] + (fault == "truncated" and letter != "D")
                if letter != "I":
                    count[fault] += 1
                    initial = (old_role or "")[:1]
                    illegal += before is not None and before + initial not in ("su", "ua", "au")
                    before = initial
                    if turn is not None:
                        gaps += max(0, turn - last - 1) if last is not None else 0
                        last = turn
                if letter != "D":
                    digest.update(f"{chr(10) if lines else ''}{role}:{text}".encode())
                    lines += 1
            faults = count["blank"], count["duplicate"], count["truncated"]
            yield conv_id, gaps, *faults, illegal, cost, "".join(letters), digest.hexdigest()

    found = edits.mapInArrow(in_batches(run, out), out)
    every = conversations.select(F.col("conv_id").alias("_id")).distinct()
    zeros = {name: 0 for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")}
    return (
        every.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left")
        .withColumn("conv_id", F.col("_id"))
        .drop("_id")
        .fillna({**zeros, "audit": "", "repaired_sha256": hashlib.sha256(b"").hexdigest()})
    )
