"""Conversation repair against a plain search. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random

import pytest

from tagwise.llm import conversations
from tagwise.llm.turn_alignment import repair


def cheapest(marks: str) -> tuple[int, str]:
    """Least cost and first audit, by keeping the best edits for each last role."""

    def better(states: dict, role: str, cost: int, audit: str) -> None:
        states[role] = min(states.get(role, (10**9, "")), (cost, audit))

    def with_inserts(states: dict) -> dict:
        states = dict(states)
        for _ in range(3):
            for role, (cost, audit) in list(states.items()):
                better(states, "a" if role == "u" else "u", cost + 5, audit + "I")
        return states

    states = {"": (0, "")}
    for mark in marks:
        after: dict = {}
        for role, (cost, audit) in with_inserts(states).items():
            better(after, role, cost + 2, audit + "D")
            if mark != "-":
                due, extra = "a" if role == "u" else "u", 5 * mark.isupper()
                kept = mark.lower() == due
                better(after, due, cost + extra + (not kept), audit + ("K" if kept else "R"))
                if role == "" and mark.lower() == "s":
                    better(after, "s", cost + extra, audit + "K")
        states = after
    return min(found for role, found in with_inserts(states).items() if role in ("", "a"))


def test_short_conversations_get_the_cheapest_first_audit():
    for count in range(5):
        for marks in map("".join, itertools.product("uaso-US", repeat=count)):
            assert repair(marks) == repair(marks, block=2) == cheapest(marks), marks


@pytest.mark.parametrize("block", [256, 3, 7])
def test_long_conversations_are_chained_from_blocks(block):
    for seed in range(300):
        draw = random.Random(seed)
        marks = "".join(draw.choices("uuuaaaso-UAS", k=draw.randint(5, 60)))
        assert repair(marks, block) == cheapest(marks), marks


ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello there!"), (1, 2, "assistant", "Hi."),
    (2, 0, "user", "One?"), (2, 1, "user", "Two?"), (2, 4, "assistant", "cut o"), (2, 5, "assistant", "Done. \n"),
    (3, 0, "user", "Same."), (3, 0, "user", "Same."), (3, 1, "assistant", None), (3, None, None, "Who?"),
    (None, 3, "tool", "Ran it."), (5, 1, "user", " \t"),
]


def expected(turns: list, audit: str) -> str:
    lines, last, left = [], "a", iter(turns)
    for edit in audit:
        role, text = next(left) if edit != "I" else ("", "")
        if edit == "D":
            continue
        if edit != "K":
            role = "assistant" if last == "u" else "user"
        last = role[:1]
        lines.append(f"{role}:{text}")
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_report_on_odd_rows(spark):
    turns = spark.createDataFrame(
        [(*row, "x") for row in ROWS], "conv_id long, turn long, role string, text string, audit string"
    ).repartition(3)
    every = spark.createDataFrame([(1,), (4,), (4,)], "conv_id long")
    found = {row["conv_id"]: row for row in conversations.repair_report(turns.drop("audit"), every).collect()}
    assert set(found) == {1, 2, 3, 4, 5, None}
    marks = {1: "sua", 2: "uuAa", 3: "ou--", 4: "", 5: "-", None: "o"}
    counts = {1: (0, 0, 0, 0, 0), 2: (2, 0, 0, 1, 2), 3: (0, 1, 1, 0, 2), 4: (0,) * 5, 5: (0, 1, 0, 0, 0), None: (0,) * 5}
    for key, row in found.items():
        cost, audit = cheapest(marks[key])
        assert tuple(row)[1:8] == (*counts[key], cost, audit), key
        own = sorted((r[1] is not None, r[1] or 0, r[2] or "", r[3] or "") for r in ROWS if r[0] == key)
        assert row["repaired_sha256"] == expected([(role, text) for *_, role, text in own], audit)
    # A column that shares the audit's name changes nothing.
    same = conversations.repair_report(turns, every).collect()
    assert sorted(map(repr, same)) == sorted(map(repr, found.values()))


def test_repaired_turns_alternate(spark):
    turns = spark.createDataFrame(ROWS, "conv_id long, turn long, role string, text string")
    repaired = conversations.repaired_turns(turns, conversations.find_repairs(turns)).orderBy("conv_id", "position")
    rows = [tuple(row) for row in repaired.where("conv_id in (1, 2)").collect()]
    assert rows == [
        (1, 0, "system", "Be kind.", "K"), (1, 1, "user", "Hello there!", "K"), (1, 2, "assistant", "Hi.", "K"),
        (2, 0, "user", "Two?", "K"), (2, 1, "assistant", "Done. \n", "K"),
    ]


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversations.repair_report(empty).collect() == []
