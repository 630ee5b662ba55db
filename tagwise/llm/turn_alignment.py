"""The cheapest way to turn a conversation's roles into ``s?(ua)+`` or nothing.

A conversation is a string with one mark per turn (``MARKS``), and its repair an
audit: one letter per edit, in order. The turns are aligned to every feasible
length of the alternating target by Wagner and Fischer's table. Targets that end
with the same role are suffixes of one another, so one table serves all lengths.
Only cells in Ukkonen's band are filled: a repair no dearer than the best one
known (the incumbent) can't delete or insert more than its cost allows.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

# Costs of the edits; what a truncated turn adds unless it is deleted.
REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
FAR = 10**9
# Cost of writing a turn as user, assistant and system, by its mark: its role's
# initial ("o" for other roles), in upper case if truncated, "-" if it must go.
MARKS = {
    "u": (0, REROLE, FAR),
    "a": (REROLE, 0, FAR),
    "s": (REROLE, REROLE, 0),
    "o": (REROLE, REROLE, FAR),
    "-": (FAR, FAR, FAR),
}
MARKS |= {mark.upper(): tuple(c + TRUNCATED for c in costs) for mark, costs in MARKS.items() if mark != "-"}
OTHER = {"u": "a", "a": "u"}
# Turns aligned in one table; longer conversations are chained from such blocks.
BLOCK_TURNS = 256
FIRST_LIMIT = 8


def repair(marks: str, block: int = BLOCK_TURNS) -> tuple[int, str]:
    """Cost and audit of the cheapest repair, the first in ASCII order of equals.

    Letters: Keep, Rerole (to user or assistant), Delete, Insert (a user or
    assistant turn). Each block is solved for every last role that may stand
    before and after it, and the best chain of blocks is followed. Inserts stand
    before a block's turns, not after them, so no block's audit starts with
    another of equal cost and the first audit of each block gives the first of all.
    """
    if not marks:
        return 0, ""
    *blocks, last = [marks[i : i + block] for i in range(0, len(marks), block)]
    closing = _solve(last, True)
    left = [{before: cost for (before, _), (cost, _) in closing.items()}]
    for part in reversed(blocks):
        ahead: dict[str, int] = {}
        for (before, after), (cost, _) in _solve(part, False).items():
            if after in left[-1]:
                ahead[before] = min(ahead.get(before, FAR), cost + left[-1][after])
        left.append(ahead)
    role, audit = "", []
    for at, part in enumerate(blocks):
        here, ahead = left[-1 - at], left[-2 - at]
        letters, role = min(
            (letters, after)
            for (before, after), (cost, letters) in _solve(part, False).items()
            if before == role and after in ahead and cost + ahead[after] == here[role]
        )
        audit.append(letters)
    return left[-1][""], "".join(audit) + closing[role, "end"][1]


@lru_cache(100_000)
def _solve(marks: str, closing: bool) -> dict[tuple[str, str], tuple[int, str]]:
    """Cheapest cost and first audit of one block, by the last role written
    before it and after it ("" for none, "end" for any that a conversation may
    end with). The band grows to the dearest incumbent until all costs fit."""
    ceiling = DELETE * len(marks) + 2 * INSERT
    limit = min(FIRST_LIMIT, ceiling)
    while True:
        found = _solve_within(marks, closing, limit)
        complete = {(b, "end") for b in ("", "s", "u", "a")} if closing else {(b, a) for b in "sua" for a in "ua"}
        worst = max((found.get(key, (ceiling, ""))[0] for key in complete | set(found)), default=ceiling)
        if worst <= limit or limit == ceiling:
            return found
        limit = min(worst, ceiling)


def _solve_within(marks: str, closing: bool, limit: int) -> dict[tuple[str, str], tuple[int, str]]:
    found: dict[tuple[str, str], tuple[int, str]] = {}

    def offer(before: str, after: str, cost: int, audit) -> None:
        if closing and after not in ("", "a"):
            return
        key = (before, "end" if closing else after)
        if cost < FAR and (key not in found or cost <= found[key][0]):
            found[key] = min(found.get(key, (FAR, "")), (int(cost), audit()))

    gone = DELETE * len(marks)
    for role in ("", "s", "u", "a"):
        offer(role, role, gone, lambda: "D" * len(marks))
    systems = [i for i, mark in enumerate(marks) if mark in "sS"]
    for i in systems:
        start = DELETE * i + MARKS[marks[i]][2]
        offer("", "s", start + DELETE * (len(marks) - i - 1), lambda: "D" * i + "K" + "D" * (len(marks) - i - 1))
    for end in "a" if closing else "au":
        table = _table(marks, end, closing, limit)
        # Roles still to write: an even number if the first of them is not ``end``.
        for parity, befores in ((0, OTHER[end]), (1, end)):
            lengths = np.arange(2 - parity, table.shape[1], 2)
            first = end if parity else OTHER[end]
            starts = [(before, 0, 0, "") for before in ("", "s", "a")] if first == "u" else [("u", 0, 0, "")]
            if first == "u":
                starts += [("", i + 1, DELETE * i + MARKS[marks[i]][2], "D" * i + "K") for i in systems]
            for before, at, spent, opening in starts:
                costs = table[at, lengths]
                least = costs.min(initial=FAR)
                for length in lengths[costs == least] if least < FAR else ():
                    offer(before, end, spent + least, lambda: opening + _trace(marks, table, end, at, int(length)))
    return found


def _table(marks: str, end: str, closing: bool, limit: int) -> np.ndarray:
    """Least cost of writing the turns from ``i`` on as ``k`` roles that
    alternate and finish with ``end``, for each ``i, k`` in the band."""
    turns, extra = len(marks), limit // INSERT
    table = np.full((turns + 1, turns + extra + 1), FAR)
    inserts = INSERT * np.arange(table.shape[1])
    table[turns, : extra + 1 if closing else 1] = inserts[: extra + 1 if closing else 1]
    odd = np.arange(table.shape[1]) % 2 == 1
    for i in range(turns - 1, -1, -1):
        low, high = max(0, turns - i - limit // DELETE), turns - i + extra + 1
        as_user, as_assistant, _ = MARKS[marks[i]]
        own, other = (as_user, as_assistant) if end == "u" else (as_assistant, as_user)
        best = table[i + 1, low:high] + DELETE
        skip = 0 if low else 1
        written = table[i + 1, low + skip - 1 : high - 1] + np.where(odd[low + skip : high], own, other)
        best[skip:] = np.minimum(best[skip:], written)
        reached = np.minimum.accumulate(best - inserts[low:high]) + inserts[low:high]
        table[i, low:high] = np.minimum(reached, FAR)
    return table


def _trace(marks: str, table: np.ndarray, end: str, i: int, k: int) -> str:
    """The first audit in ASCII order among the cheapest from cell ``i, k`` on."""
    audit = []
    while i < len(marks) or k:
        cost = table[i, k]
        if i < len(marks) and table[i + 1, k] + DELETE == cost:
            audit.append("D")
            i += 1
        elif k and table[i, k - 1] + INSERT == cost:
            audit.append("I")
            k -= 1
        else:
            role = end if k % 2 else OTHER[end]
            audit.append("K" if marks[i].lower() == role else "R")
            i, k = i + 1, k - 1
    return "".join(audit)
