"""Removal of passages that occur earlier in the corpus, byte by byte."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.llm.documents import utf8
from tagwise.llm.groups import LARGE_GROUPS, join_groups
from tagwise.llm.suffixes import ranked_suffixes
from tagwise.session import checked_broadcast, materialize

# Bytes of a string that may not occur twice.
WINDOW = 100
# Bytes of an anchor. Every window has one, chosen by its content alone.
ANCHOR = 16
# Slots of the fixed-size bitmap (16 MB) that marks anchors found twice.
SLOTS = 1 << 27
# The parts around anchors found more often than this are compared by hashes.
FREQUENT = 2_000
# Stretches that one task sorts, on average.
BUCKET_STRETCHES = 4_000
BROADCAST_TEXTS = 200_000
# Null ids come after all others.
LAST_ID = (1 << 63) - 1
# Bytes of a text that are hashed at once.
BLOCK = 1 << 20

STEP = np.uint64(0x9E3779B97F4A7C15)


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _anchor_hashes(text: np.ndarray) -> np.ndarray:
    """A hash of the ``ANCHOR`` bytes from each position on."""
    found, width = text.astype(np.uint64) + np.uint64(1), 1
    factor = 0x9E3779B97F4A7C15
    while width < ANCHOR:
        found = found[:-width] * np.uint64(factor) + found[width:]
        factor, width = factor * factor % 2**64, 2 * width
    return _scramble(found)


def anchors_of(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of a text: their hashes, and the first and last window of each.

    A window's anchor is its part with the smallest hash, the leftmost of equal
    ones, so equal windows have equal anchors at the same place. Windows of one
    anchor follow each other.
    """
    keys, firsts, lasts = [], [], []
    for block in range(0, max(0, len(text) - WINDOW + 1), BLOCK):
        part = np.frombuffer(text, np.uint8, min(BLOCK + WINDOW - 1, len(text) - block), block)
        hashes = _anchor_hashes(part)
        ranked = (hashes & ~np.uint64(2 * BLOCK - 1)) | np.arange(len(hashes), dtype=np.uint64)
        wide, width = WINDOW - ANCHOR + 1, 1
        while 2 * width <= wide:
            ranked = np.minimum(ranked[:-width], ranked[width:])
            width *= 2
        if width < wide:
            ranked = np.minimum(ranked[: width - wide], ranked[wide - width :])
        chosen = (ranked & np.uint64(2 * BLOCK - 1)).astype(np.int64)
        starts = np.flatnonzero(np.diff(chosen, prepend=-1))
        keys.append(hashes[chosen[starts]])
        firsts.append(starts + block)
        lasts.append(np.append(starts[1:], len(chosen)) - 1 + block)
    if not keys:
        return np.array([], np.uint64), np.array([], np.int64), np.array([], np.int64)
    return np.concatenate(keys), np.concatenate(firsts), np.concatenate(lasts)


def _distinct_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Names of all rows' texts, and each text once, with its first id.

    A text is named by its 128-bit hash; copies of it hold nothing new.
    """
    name = F.unhex(F.md5(utf8()))
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID))
    rows, _ = materialize(docs.select("doc_id", rank.alias("rank"), name.alias("name")), "text-names")
    copied = rows.groupBy("name", "rank").agg(F.count("*").alias("times")).groupBy("name")
    copied = copied.agg(F.min("rank").alias("first_rank"), F.sum("times").alias("copies"), F.max("times").alias("times"))
    copied, _ = materialize(copied.where("copies > 1"), "copied-texts")
    texts = docs.select(rank.alias("rank"), name.alias("name"), utf8().alias("text"))
    texts = texts.join(checked_broadcast(copied, limit=BROADCAST_TEXTS), "name", "left")
    texts = texts.where("first_rank is null or rank = first_rank")
    if not copied.where("times > 1").isEmpty():
        # Some rows have both their id and their text in common.
        again, _ = materialize(texts.where("times > 1").dropDuplicates(["name"]), "repeated-rows")
        texts = texts.where("times is null or times = 1").unionByName(again)
    rows = join_groups(rows, copied.drop("times"), "name", "copies", rows.count())
    return rows, texts.select("rank", "name", "text")


def _repeated_anchors(texts: DataFrame) -> tuple[bytes, set[int]]:
    """A bitmap of anchors found more than once, and the frequent ones."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [anchors_of(text.as_py())[0] for text in batch["text"]]
            keys = np.concatenate(keys) if keys else np.array([], np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["key"])

    counts = texts.select("text").mapInArrow(find, "key long").groupBy("key").agg(F.count("*").alias("times"))
    counts, _ = materialize(counts.where("times > 1"), "repeated-anchors")
    slot = F.pmod("key", F.lit(SLOTS))
    # Built-in bitmaps hold 32768 bits each and number their buckets from 1.
    parts = counts.groupBy(F.bitmap_bucket_number(slot + 1).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot + 1)).alias("bits")
    )
    bitmap = bytearray(SLOTS // 8)
    for row in parts.toLocalIterator():
        at = (row["part"] - 1) * 4096
        bitmap[at : at + 4096] = row["bits"]
    total = counts.agg(F.sum("times")).first()[0] or 0
    # No more than a hundred times LARGE_GROUPS anchors can be this frequent.
    frequent = counts.where(F.col("times") > max(FREQUENT, total / (100 * LARGE_GROUPS))).select("key").collect()
    return bytes(bitmap), {row["key"] for row in frequent}


def _name(part: bytes) -> bytes:
    """A 128-bit hash of some bytes."""
    return hashlib.blake2b(part, digest_size=16).digest()


def _stretches(texts: DataFrame, bitmap: bytes, frequent: set[int]) -> DataFrame:
    """Parts of texts that may hold repeated windows.

    ``key`` is the anchor's hash and ``part`` the bytes of all its windows; at
    frequent anchors ``whole`` is a 128-bit hash of the part.
    """
    shared = texts.sparkSession.sparkContext.broadcast((np.frombuffer(bitmap, np.uint8), np.array(sorted(frequent), np.int64)))
    names = ["key", "whole", "rank", "name", "start", "part"]
    kinds = [pa.int64(), pa.binary(), pa.int64(), pa.binary(), pa.int64(), pa.binary()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, often = shared.value
        for batch in batches:
            rows = []
            for rank, name, value in zip(batch["rank"].to_pylist(), batch["name"].to_pylist(), batch["text"]):
                text = value.as_py()
                hashes, firsts, lasts = anchors_of(text)
                slot = (hashes.view(np.int64) % SLOTS).astype(np.int64)
                found = np.flatnonzero(bits[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)
                split = np.isin(hashes.view(np.int64)[found], often)
                for at, single in zip(found.tolist(), split.tolist()):
                    key, first, last = int(hashes.view(np.int64)[at]), int(firsts[at]), int(lasts[at])
                    part = text[first : last + WINDOW]
                    rows.append((key, _name(part) if single else None, rank, name, first, part))
                if len(rows) > 20_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    schema = "key long, whole binary, rank long, name binary, start long, part binary"
    return texts.mapInArrow(cut, schema)


def repeated_windows(parts: list[bytes], order: list[int]) -> list[np.ndarray]:
    """For each part, which of its windows also start earlier.

    ``order`` ranks the parts by place in the corpus. A part equal to an
    earlier one is repeated as a whole; the others are sorted by suffix, which
    brings equal windows together.
    """
    found = [np.zeros(len(part) - WINDOW + 1, bool) for part in parts]
    first_with: dict[bytes, int] = {}
    for at in sorted(range(len(parts)), key=order.__getitem__):
        if first_with.setdefault(parts[at], at) != at:
            found[at][:] = True
    own = sorted(first_with.values(), key=order.__getitem__)
    if len(own) > 1:
        text = b"".join(parts[at] for at in own)
        sizes = [len(parts[at]) for at in own]
        place = np.arange(len(text)) - np.repeat(np.cumsum([0, *sizes[:-1]]), sizes)
        whole = place <= np.repeat(sizes, sizes) - WINDOW
        suffixes, rank = ranked_suffixes(text, WINDOW)
        suffixes = suffixes[whole[suffixes]]
        again = np.zeros(len(text), bool)  # a window equal to the one sorted before it
        again[suffixes[1:][rank[suffixes[1:]] == rank[suffixes[:-1]]]] = True
        for at, end in zip(own, np.cumsum(sizes).tolist()):
            found[at] = again[end - len(parts[at]) : end - WINDOW + 1]
    return found


def _repeats_in_buckets(stretches: DataFrame) -> DataFrame:
    """``name, start, end`` of repeated bytes among parts with equal anchors."""
    buckets = max(1, stretches.count() // BUCKET_STRETCHES)

    def compare(bucket: pd.DataFrame) -> pd.DataFrame:
        rows = []
        bucket = bucket.sort_values(["key", "rank", "name", "start"])
        mixed = bucket.groupby("key")["part"].transform("nunique").to_numpy() > 1
        # Anchors whose parts are all equal need no sorting: later ones repeat.
        later = bucket["key"].duplicated().to_numpy() & ~mixed
        for name, start, part in bucket.loc[later, ["name", "start", "part"]].itertuples(index=False):
            rows.append((name, start, start + len(part)))
        rest = bucket[mixed].sort_values(["rank", "name", "start"])
        flags = repeated_windows(rest["part"].tolist(), list(range(len(rest))))
        for name, start, flag in zip(rest["name"], rest["start"], flags):
            edges = np.flatnonzero(np.diff(flag.astype(np.int8), prepend=0, append=0))
            rows.extend((name, start + a, start + b - 1 + WINDOW) for a, b in edges.reshape(-1, 2).tolist())
        return pd.DataFrame(rows, columns=["name", "start", "end"])

    return (
        stretches.withColumn("bucket", F.pmod(F.xxhash64("key"), F.lit(buckets)))
        .groupBy("bucket")
        .applyInPandas(compare, "name binary, start long, end long")
    )


def _repeats_by_name(pieces: DataFrame, firsts: DataFrame) -> DataFrame:
    """``name, start, end`` of pieces of ``size`` bytes that have an earlier equal
    one. Equal pieces have one ``whole``; ``firsts`` holds the ``first`` of each
    and their number, ``times``."""
    repeated = firsts.where("times > 1").select("whole", "times", F.struct("first.rank", "first.name", "first.start").alias("first"))
    found = join_groups(pieces, repeated, "whole", "times", pieces.count())
    later = F.struct("rank", "name", "start") > F.col("first")
    return found.where(later).select("name", "start", (F.col("start") + F.col("size")).alias("end"))


def _repeats_at_frequent(parts: DataFrame) -> DataFrame:
    """``name, start, end`` of repeated bytes in parts with frequent anchors.

    Parts equal to an earlier one are repeated as a whole. Only the first of
    equal parts are split into windows, which are then compared the same way.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for portion in range(0, len(batch), 500):
                own = batch.slice(portion, 500)
                parts = own["part"].to_pylist()
                windows = [(at, place) for at, part in enumerate(parts) for place in range(len(part) - WINDOW + 1)]
                names = [_name(parts[at][place : place + WINDOW]) for at, place in windows]
                at, place = np.array(windows).T
                starts = own["start"].to_numpy()[at] + place
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.binary()), own["rank"].take(pa.array(at)), own["name"].take(pa.array(at)), pa.array(starts)],
                    ["whole", "rank", "name", "start"],
                )

    first = F.min(F.struct("rank", "name", "start", "part")).alias("first")
    firsts, _ = materialize(parts.groupBy("whole").agg(first, F.count("*").alias("times")), "frequent-parts")
    repeated = _repeats_by_name(parts.select("whole", "rank", "name", "start", F.length("part").alias("size")), firsts)
    windows = firsts.select("first.*").mapInArrow(split, "whole binary, rank long, name binary, start long")
    windows, _ = materialize(windows, "frequent-windows")
    first = F.min(F.struct("rank", "name", "start")).alias("first")
    firsts = windows.groupBy("whole").agg(first, F.count("*").alias("times")).where("times > 1")
    firsts, _ = materialize(firsts, "repeated-windows")
    return repeated.union(_repeats_by_name(windows.withColumn("size", F.lit(WINDOW)), firsts))


def remove_repeats(docs: DataFrame, with_text: bool = False) -> DataFrame:
    """Documents without the bytes of repeated passages.

    A byte is removed when a string of ``WINDOW`` bytes over it also starts
    earlier: in a smaller ``doc_id``, or before in the same document. All
    strings are judged on the texts as given.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``, a row per
    input row, and the remaining bytes as ``kept`` with ``with_text``. Null and
    empty texts are empty. Of equal texts with the same id all stay; a null id
    counts as the last. Different texts with the same id, or without one, are
    ordered by their hashes, so one of them keeps what they share.

    Every window has an anchor that depends on its content only. Anchors found
    once are passed over; parts of texts around the others are dealt by anchor
    to tasks, which sort their suffixes. Parts around very frequent anchors, then
    the windows of those that differ, are grouped by hashes instead, so no group
    grows with the corpus.
    """
    rows, texts = _distinct_texts(docs)
    bitmap, frequent = _repeated_anchors(texts)
    stretches, _ = materialize(_stretches(texts, bitmap, frequent), "stretches")
    spans = _repeats_in_buckets(stretches.where("whole is null").drop("whole"))
    spans = spans.union(_repeats_at_frequent(stretches.where("whole is not null").drop("key")))
    spans = spans.groupBy("name").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))
    spans, _ = materialize(spans, "repeated-spans")
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID))
    first = rows.where("first_rank is not null").select("name", "first_rank").distinct()
    marked = docs.select("doc_id", F.unhex(F.md5(utf8())).alias("name"), utf8().alias("text"))
    marked = marked.join(checked_broadcast(first, limit=BROADCAST_TEXTS), "name", "left")
    marked = marked.join(checked_broadcast(spans, limit=BROADCAST_TEXTS), "name", "left")
    marked = marked.select("doc_id", "text", "spans", F.coalesce(rank > F.col("first_rank"), F.lit(False)).alias("copy"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, value, spans, copy in zip(*(batch[c] for c in ("doc_id", "text", "spans", "copy"))):
                text = value.as_py()
                if copy.as_py() and len(text) >= WINDOW:
                    merged = [[0, len(text)]]
                else:
                    merged = []
                    for span in spans.as_py() or []:
                        if merged and span["start"] <= merged[-1][1]:
                            merged[-1][1] = max(merged[-1][1], span["end"])
                        else:
                            merged.append([span["start"], span["end"]])
                edges = [0, *(x for span in merged for x in span), len(text)]
                kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
                digest = hashlib.sha256(kept).hexdigest()
                found.append((doc_id.as_py(), len(text), len(text) - len(kept), len(merged), digest, kept if with_text else None))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*found), kinds)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    result = marked.withColumn("doc_id", F.col("doc_id").cast("long")).mapInArrow(keep, schema)
    return result if with_text else result.drop("kept")
