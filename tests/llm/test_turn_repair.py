"""Repairs of conversations against a search through all edits.  All turns are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from pricetrail.llm import turn_repair
from pricetrail.llm.turn_repair import repair_digests, repaired, repaired_turns

ROLES = {"u": "user", "a": "assistant", "s": "system", "t": "tool", "": None}
COLUMNS = "conv_id long, turn long, role string, text string"


def every_repair(turns):
    """The least (cost, letters) over all edits, found by trying them."""
    after = {"": "u", "s": "u", "a": "u", "u": "a"}
    best = (3 * len(turns), "D" * len(turns))
    todo = [(0, "", 0, "", 0)]
    while todo:
        cost, letters, i, state, inserted = todo.pop()
        if cost > best[0]:
            continue
        if i == len(turns) and state in ("", "a"):
            best = min(best, (cost, letters))
        if i < len(turns):
            initial, fault = turns[i]
            extra = fault == "truncated"
            todo.append((cost + 3, letters + "D", i + 1, state, inserted))
            if fault not in ("blank", "duplicate"):
                if initial == after[state] or (initial == "s" and state == ""):
                    todo.append((cost + extra, letters + "K", i + 1, initial, inserted))
                todo.append((cost + 2 + extra, letters + "R", i + 1, after[state], inserted))
        if inserted < len(turns) + 2:
            todo.append((cost + 2, letters + "I", i, after[state], inserted + 1))
    return best


def repair(turns):
    rows = list(repaired((i, ROLES[initial], "x", fault) for i, (initial, fault) in enumerate(turns)))
    cost = sum({"K": 0, "R": 2, "D": 3, "I": 2}[r[0]] + (r[5] == "truncated" and r[0] != "D") for r in rows)
    assert re.fullmatch("(s?(ua)+)?", "".join(r[3][0] for r in rows if r[3]))
    return cost, "".join(r[0] for r in rows)


@pytest.mark.parametrize("part", [1, 2, 3, 60])
def test_repairs_are_the_cheapest_and_first_in_order(part, monkeypatch):
    monkeypatch.setattr(turn_repair, "PART", part)
    rnd = random.Random(part)
    for _ in range(400):
        faults = [None, None, None, None, "blank", "duplicate", "truncated"]
        turns = [(rnd.choice(["u", "a", "u", "a", "s", "t", ""]), rnd.choice(faults)) for _ in range(rnd.randint(1, 5))]
        assert repair(turns) == every_repair(turns)


def test_long_conversations_are_repaired_alike_in_parts(monkeypatch):
    rnd = random.Random(9)
    turns = [(rnd.choice("ua") if rnd.random() < 0.2 else "ua"[i % 2], None) for i in range(300)]
    monkeypatch.setattr(turn_repair, "PART", 1000)
    whole = repair(turns)
    monkeypatch.setattr(turn_repair, "PART", 13)
    assert repair(turns) == whole


def test_digests_of_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."),
        (1, 3, "assistant", "Well"),
        (1, 3, "assistant", "Well"),
        (2, None, None, None),
        (2, None, "user", " "),
        (3, 1, "system", "S."),
        (None, 7, "assistant", "Yes!\n"),
    ]
    turns = spark.createDataFrame([(*r, 5) for r in rows], COLUMNS + ", edit int")
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,), (None,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair_digests(repaired_turns(turns), ids).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1] == (2, 0, 1, 1, 1, 4, "KKD", sha("user:Hi.\nassistant:Well"))
    assert found[2] == (0, 2, 0, 0, 1, 6, "DD", sha(""))
    assert found[3] == (0, 0, 0, 0, 0, 3, "D", sha(""))
    assert found[4] == (0, 0, 0, 0, 0, 0, "", sha(""))
    assert found[None] == (0, 0, 0, 0, 0, 2, "IK", sha("user:\nassistant:Yes!\n"))


def test_no_turns_need_no_repair(spark):
    assert repaired_turns(spark.createDataFrame([], COLUMNS)).count() == 0
