"""Repairing conversations whose turns are missing, repeated, cut off or out of turn."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwise.llm.documents import text_or_empty
from tagwise.llm.turn_alignment import OTHER, repair

# Conversations or turns in one batch of results.
BATCH_ROWS = 1_000
ROLES = {"u": "user", "a": "assistant"}
# The order of turns; turns of equal number are told apart by role and text.
ORDER = ["turn", "role", "opening", "digest"]

FINDINGS = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"


def marked_turns(turns: DataFrame) -> DataFrame:
    """Each turn without its text: ``conv_id``, ``ORDER``, ``initial`` of the role
    and its first fault, if any: "blank" (no text), "duplicate" (an earlier turn
    of the conversation has its role and text) or "truncated" (its last
    character, white space aside, is none of ``.!?``)."""
    text = text_or_empty()
    earlier = Window.partitionBy("conv_id", "role", "digest").orderBy("turn")
    return (
        turns.select(
            "conv_id", *_order(), (~text.rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
            (~text.rlike(r"[.!?][\x20\x09-\x0D]*\z")).alias("truncated"),
        )
        .withColumn("copy", F.row_number().over(earlier) > 1)
        .select(
            "conv_id", *ORDER, F.substring("role", 1, 1).alias("initial"),
            F.when(F.col("blank"), "blank").when(F.col("copy"), "duplicate").when(F.col("truncated"), "truncated")
            .alias("fault"),
        )
    )


def find_repairs(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and its cheapest repair.

    Returns ``conv_id`` and ``FINDINGS``: missing turn numbers between the least
    and the greatest; turns by first fault; neighbouring turns that don't
    alternate (a system turn may stand before a user's); and the cost and audit
    of the edits that ``turn_alignment.repair`` finds, where blank and repeated
    turns must go. ``conversations`` names in ``conv_id`` conversations to return
    even if no turn of theirs is left.

    Turns reach a task in order and without their text, and are read as a stream
    that keeps one letter of each, so one conversation may hold much of the table.
    """
    rows = marked_turns(turns).withColumn("present", F.lit(True))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    kind = rows.schema["conv_id"].dataType.simpleString()

    def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "present", "turn", "initial", "fault"]
        found = ((key, *_findings(rows)) for key, rows in _conversations(batches, names))
        yield from _batches(found, schema)

    columns = f"conv_id {kind}, {FINDINGS}"
    schema = _arrow_schema(rows.select("conv_id"), FINDINGS)
    return (
        rows.repartition("conv_id")
        .sortWithinPartitions("conv_id", *ORDER)
        .select("conv_id", "present", "turn", "initial", "fault")
        .mapInArrow(examine, columns)
    )


def repaired_turns(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The turns after the edits of ``repairs`` (see ``find_repairs``):
    ``conv_id, position, role, text, edit``, numbered from 0."""
    kind = turns.schema["conv_id"].dataType.simpleString()

    def rows_of(conversations: Iterable) -> Iterator[tuple]:
        for header, rows in conversations:
            for at, (edit, role, text) in enumerate(_edited(rows, header[-1])):
                yield header[0], at, role, text, edit

    return _with_texts(turns, repairs, rows_of, f"conv_id {kind}", "position long, role string, text string, edit string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``find_repairs`` with ``repaired_sha256``, the digest of the repaired
    turns written as ``role:text`` lines, one row per conversation.

    Null roles and texts count as empty, null turn numbers come first. Turns of
    equal number are ordered by role and text. A null ``conv_id`` is a
    conversation of its own. Further columns are ignored. A conversation without
    turns has zeros, an empty audit and the digest of the empty string.
    """
    repairs = find_repairs(turns, conversations)
    kind = turns.schema["conv_id"].dataType.simpleString()

    def rows_of(found: Iterable) -> Iterator[tuple]:
        for header, rows in found:
            digest, separator = hashlib.sha256(), b""
            for _, role, text in _edited(rows, header[-1]):
                digest.update(separator + role.encode() + b":" + text.encode())
                separator = b"\n"
            yield *header, digest.hexdigest()

    return _with_texts(turns, repairs, rows_of, f"conv_id {kind}, {FINDINGS}", "repaired_sha256 string")


def _order() -> list[Column]:
    text = text_or_empty()
    return [
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.substring(text, 1, 64).alias("opening"),
        F.unhex(F.md5(text.cast("binary"))).alias("digest"),
    ]


def _with_texts(turns: DataFrame, repairs: DataFrame, rows_of: Callable, first: str, more: str) -> DataFrame:
    """Rows that ``rows_of`` makes of each conversation's findings and turns.

    The findings are sorted before the turns they belong to, so a task knows the
    edits when the texts stream by and never holds a whole conversation.
    """
    texts = turns.select("conv_id", *_order(), text_or_empty().alias("text"), F.lit(True).alias("present"))
    rows = repairs.unionByName(texts, allowMissingColumns=True)
    names = ["conv_id", *[part.split()[0] for part in FINDINGS.split(", ")], "role", "text"]

    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((next(rows)[:-2], (row[-2:] for row in rows)) for _, rows in _conversations(batches, names))
        yield from _batches(rows_of(found), schema)

    head = repairs if "," in first else repairs.select("conv_id")
    schema = _arrow_schema(head, more)
    return (
        rows.repartition("conv_id")
        .sortWithinPartitions("conv_id", F.col("present").asc_nulls_first(), *ORDER)
        .select(*names)
        .mapInArrow(edit, f"{first}, {more}")
    )


def _arrow_schema(head: DataFrame, more: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType(head.schema.fields + StructType.fromDDL(more).fields))


def _conversations(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[tuple]:
    """Each conversation's id and its rows, read batch by batch."""
    rows = (row for batch in batches for row in zip(*(batch[name].to_pylist() for name in names)))
    return groupby(rows, itemgetter(0))


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, BATCH_ROWS)):
        columns = [pa.array(column, field.type) for column, field in zip(zip(*part), schema)]
        yield pa.RecordBatch.from_arrays(columns, schema=schema)


def _findings(rows: Iterator[tuple]) -> tuple:
    """``FINDINGS`` of one conversation's turns in order."""
    faults = {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}
    marks, illegal, before = bytearray(), 0, None
    numbers, least, last = 0, None, None
    for _, present, turn, initial, fault in rows:
        if not present:
            continue
        if turn is not None and turn != last:
            least, last, numbers = (turn if least is None else least), turn, numbers + 1
        faults[fault] += 1
        illegal += before is not None and before + initial not in ("su", "ua", "au")
        before = initial
        mark = initial if initial in ("u", "a", "s") else "o"
        marks += (mark.upper() if fault == "truncated" else "-" if fault else mark).encode()
    gaps = last - least + 1 - numbers if numbers else 0
    return gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, *repair(marks.decode())


def _edited(turns: Iterator[tuple[str, str]], audit: str) -> Iterator[tuple[str, str, str]]:
    """The edit, role and text of each turn that ``audit`` leaves or inserts."""
    before = "a"
    for edit in audit:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES[OTHER.get(before, "u")]
        before = role[:1]
        yield edit, role, text
