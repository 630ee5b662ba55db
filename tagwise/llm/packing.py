"""Packing tokenized documents into training sequences of a fixed length."""

from __future__ import annotations

import functools
import math
import os
import string
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagwise.llm.documents import portions, utf8
from tagwise.llm.words import Remembered
from tagwise.session import checked_broadcast, materialize

SEQUENCE_TOKENS = 4096
END_ID = 1
# Pieces packed together in one task. Larger shards waste no less: each leaves
# at most a few sequences part empty out of thousands.
SHARD_PIECES = 60_000
# Places of up to this many pieces go to the token ids, which then stay where they are.
BROADCAST_PLACES = 500_000

MARKS = string.punctuation.encode()
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"


@functools.cache
def word_ids(tokenizer_path: str) -> Remembered:
    """Token ids of words as little-endian 32-bit bytes, kept by a worker.

    Where the tokenizer ignores case and splits marks from letters, words of
    plain letters go straight to its model, which gives the same ids sooner, and
    a full stop or comma after such a word is looked up on its own.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    model = tokenizer.model

    def whole(word: str) -> list[int]:
        return tokenizer.encode(word, add_special_tokens=False).ids

    def plain(word: str) -> list[int]:
        return [token.id for token in model.tokenize(word.lower())]

    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    direct = not any(text.isalpha() for text in added) and all(
        whole(word + marks) == plain(word) + whole(marks)
        for word in ("a", "The", "QUICK", "Jumpingly")
        for marks in ("", ".", ",", "'", "!?", "$%#")
    )

    def encode(word: bytes) -> bytes:
        if direct and word.isalpha():
            ids = plain(word.decode())
        else:
            stem = word.rstrip(MARKS)
            # Letters of up to two bytes are letters to every tokenizer.
            if direct and b"" != stem != word and max(stem) < 0xE0 and stem.decode().isalpha():
                return found[stem] + found[word[len(stem) :]]
            ids = whole(word.decode())
        return np.array(ids, "<u4").tobytes()

    found = Remembered(encode)
    return found


def cut_documents(
    docs: DataFrame, tokenizer_path: str, size: int = SEQUENCE_TOKENS, with_ids: bool = False
) -> DataFrame:
    """Tokenized documents, cut into pieces of ``size`` tokens.

    The tokenizer must drop white space between words, so that a text's ids are
    those of its words in order; an end id follows. Only documents longer than
    ``size`` have several pieces. ``ids`` holds the piece's ids as 32-bit
    little-endian integers, or null without ``with_ids``.
    """
    end = np.array([END_ID], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = word_ids(tokenizer_path)
        for part in (batch.slice(*run) for batch in batches for run in portions(batch["text"])):
            rows = []
            for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"]):
                ids = b"".join(map(ids_of.__getitem__, text.as_py().split())) + end
                for piece, start in enumerate(range(0, len(ids) // 4, size)):
                    own = ids[4 * start : 4 * (start + size)]
                    rows.append((doc_id, piece, start, len(own) // 4, zlib.crc32(own), own if with_ids else None))
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                ["doc_id", "piece", "start", "length", "ids_crc32", "ids"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), utf8().alias("text")).mapInArrow(cut, PIECES)


def length_patterns(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Ways to fill a sequence exactly with two or three pieces.

    Returns lengths as rows of three (0 for none), and each pattern's count of
    pieces. Triples take every first length with the rest split at four ratios,
    so every length is in some patterns and their number stays linear in size.
    """
    first = np.arange(1, size)
    pairs = np.stack([first, size - first, 0 * first], 1)
    triples = [np.stack([first, rest * k // 8, rest - rest * k // 8], 1) for rest in [size - first] for k in range(1, 5)]
    patterns = np.unique(np.sort(np.concatenate([pairs, *triples]), axis=1), axis=0)
    return patterns, (patterns > 0).sum(1)


def fit_patterns(histogram: np.ndarray, rounds: int = 200) -> tuple[np.ndarray, np.ndarray]:
    """Repeat counts of patterns that best explain a histogram of lengths.

    Non-negative least squares by multiplicative updates: counts start positive
    and each round scales them by how far the lengths they use are still short
    of or beyond the histogram, which never makes them negative. Counts are
    then rounded, largest first, to what the histogram still holds.
    """
    patterns, _ = length_patterns(len(histogram) - 1)
    wanted = histogram.astype(float)
    wanted[0] = 0
    repeats = np.ones(len(patterns))
    pull = wanted[patterns].sum(1)
    for _ in range(rounds):
        used = sum(np.bincount(patterns[:, k], repeats, len(histogram)) for k in range(3))
        used[0] = 0
        repeats *= pull / np.maximum(used[patterns].sum(1), 1e-12)
    left = histogram.copy()
    counts = np.zeros(len(patterns), int)
    for at in np.argsort(-repeats, kind="stable"):
        if repeats[at] < 0.5:
            break
        lengths, times = np.unique(patterns[at][patterns[at] > 0], return_counts=True)
        counts[at] = min(round(repeats[at]), *(left[lengths] // times))
        left[lengths] -= counts[at] * times
    return patterns[counts > 0], counts[counts > 0]


def pack_lengths(lengths: np.ndarray, size: int = SEQUENCE_TOKENS) -> tuple[np.ndarray, np.ndarray]:
    """A sequence number and an offset for each length.

    Repeated exact patterns take most pieces; the rest go, longest first, each
    to the fullest sequence that still has room.
    """
    order = np.argsort(lengths, kind="stable")
    histogram = np.bincount(lengths, minlength=size + 1)
    following = np.concatenate([[0], np.cumsum(histogram)[:-1]])
    sequence, offset = np.empty(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0
    patterns, counts = fit_patterns(histogram)
    for pattern, count in zip(patterns, counts):
        place = 0
        for length in pattern[pattern > 0]:
            taken = order[following[length] : following[length] + count]
            following[length] += count
            sequence[taken], offset[taken] = np.arange(opened, opened + count), place
            place += length
        opened += count
    room: list[list[int]] = [[] for _ in range(size + 1)]
    with_room = 0  # bit r is set while a sequence with room for r tokens is open
    ends = np.cumsum(histogram)
    for length in range(size, 0, -1):
        for at in order[following[length] : ends[length]]:
            if fitting := with_room >> length:
                free = length + (fitting & -fitting).bit_length() - 1
                own = room[free].pop()
                if not room[free]:
                    with_room ^= 1 << free
            else:
                own, free, opened = opened, size, opened + 1
            sequence[at], offset[at] = own, size - free
            if free > length:
                room[free - length].append(own)
                with_room |= 1 << (free - length)
    return sequence, offset


def pack_documents(
    docs: DataFrame, tokenizer_path: str | None = None, size: int = SEQUENCE_TOKENS, with_ids: bool = False
) -> DataFrame:
    """Place every document in a training sequence of at most ``size`` tokens.

    Returns a row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``, and its token ids as ``ids`` with ``with_ids``.
    Pieces are dealt by hash to shards of about ``SHARD_PIECES``, each packed on
    its own by their lengths, so a task's memory does not grow with the corpus;
    token ids are joined to their places afterwards. A null or empty
    text is a piece of one token, the end id. Repeated rows are packed each.
    ``tokenizer_path`` defaults to ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = cut_documents(docs, path, size, with_ids).withColumn("row", F.monotonically_increasing_id())
    pieces, _ = materialize(pieces, "document-pieces")
    shards = max(1, math.ceil(pieces.count() / SHARD_PIECES))
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["row"] * with_ids]

    def pack(shard: pd.DataFrame) -> pd.DataFrame:
        own, offset = pack_lengths(shard["length"].to_numpy(), size)
        return shard[names].assign(sequence_id=(shard["shard"].to_numpy() << 32) + own, offset=offset)

    kinds = dict(pieces.dtypes)
    schema = ", ".join(f"{n} {kinds[n]}" for n in names) + ", sequence_id long, offset long"
    shard = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(shards))
    packed = pieces.select(*names, shard.alias("shard")).groupBy("shard").applyInPandas(pack, schema)
    if with_ids:
        places = checked_broadcast(packed.select("row", "sequence_id", "offset"), pieces, limit=BROADCAST_PLACES)
        columns = [*names[:-1], "ids", "sequence_id", "offset"]
        packed = pieces.join(places, "row").select(*columns)
    return packed
