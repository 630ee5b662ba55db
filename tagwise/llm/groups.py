"""Joining rows to per-group results when one group may hold much of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A group is large when it holds more than one row in this many, so there are
# never more large groups than this, whatever the size of the table.
LARGE_GROUPS = 1000
# Tables of up to this many rows fit one task whatever their groups are.
ONE_TASK_ROWS = 1_000_000
# Groups of a table of up to this many rows are few enough to broadcast.
BROADCAST_ROWS = 200_000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, total: int) -> DataFrame:
    """``rows``, ``total`` in number, left-joined to ``groups``, which holds one
    row per ``key`` of theirs.

    Rows of large groups (``size`` over a thousandth of ``total``) meet their
    group by broadcast and stay where they are; at most ``LARGE_GROUPS`` groups
    can be that large, which bounds what is broadcast. All other rows are
    joined by a shuffle on the key, where no key is then heavy. Rows without a
    group, or with a null key, keep null group columns. ``rows`` should be
    narrow: of a table with up to ``ONE_TASK_ROWS`` rows, all may have one key.
    """
    if total <= BROADCAST_ROWS:
        return rows.join(F.broadcast(groups), key, "left")
    if total <= ONE_TASK_ROWS:
        return rows.join(groups, key, "left")
    bound = total / LARGE_GROUPS
    large = F.broadcast(groups.where(F.col(size) > bound))
    small = groups.where(F.col(size) <= bound)
    return rows.join(large, key).unionByName(
        rows.join(large.select(key), key, "left_anti").join(small, key, "left")
    )
