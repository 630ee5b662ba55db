"""Rules that keep well-written documents and reject junk."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.llm.documents import utf8
from tagwise.session import checked_broadcast

# Word n-grams (one and two words) are counted in this many hash buckets.
BUCKETS = 50_000
# Added to a bucket's count and to what it would be if trusted texts were like
# all others, so that rare n-grams say little.
PRIOR_COUNT = 5
# Trusted ids are broadcast up to this many; beyond it the tables are shuffled.
BROADCAST_IDS = 1_000_000
# Least mean log-likelihood ratio of a document that is kept.
LEAST_RATIO = -0.12
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

CONTINUATION = bytes(range(0x80, 0xC0))
WHITE_SPACE = b" \t\n\x0b\f\r"
SYMBOLS = b"#*$%&|<>"

VERDICT = pa.struct(
    [
        ("n_words", pa.int64()),
        ("word_chars", pa.int64()),
        ("n_symbols", pa.int64()),
        ("n_dup_lines", pa.int64()),
        ("n_repeat_words", pa.int64()),
        ("ratio", pa.float64()),
    ]
)


def buckets_of(words: list[bytes]) -> np.ndarray:
    """Hash buckets of a text's words and pairs of neighbouring words."""
    single = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    pairs = (single[:-1] * np.uint64(0x9E3779B97F4A7C15) + single[1:]) * np.uint64(0xFF51AFD7ED558CCD)
    return (np.concatenate([single, pairs >> np.uint64(32)]) % np.uint64(BUCKETS)).astype(np.int64)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found more than once in the text."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    seen: dict[tuple, int] = {}
    covered = np.zeros(len(words), bool)
    for at, window in enumerate(windows):
        first = seen.setdefault(window, at)
        if first != at:
            covered[first : first + 3] = covered[at : at + 3] = True
    return int(covered.sum())


def text_measures(text: bytes) -> tuple[list[bytes], tuple[int, ...]]:
    """A text's words, and its counts in the order of ``VERDICT``."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return words, (
        len(words),
        len(text.translate(None, CONTINUATION + WHITE_SPACE)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def fit_ratios(docs: DataFrame, trusted_ids: DataFrame) -> np.ndarray:
    """Log-likelihood ratio of each n-gram bucket, trusted texts against all.

    Every document is counted, and trusted ones twice: in the raw corpus and in
    the target. Each task adds up its own documents first, so the shuffle
    carries at most one row per bucket and task and the driver one per bucket.
    """
    trusted = trusted_ids.select("doc_id").where("doc_id is not null").distinct()
    marked = docs.select("doc_id", utf8().alias("text")).join(
        checked_broadcast(trusted.withColumn("trusted", F.lit(True)), limit=BROADCAST_IDS), "doc_id", "left"
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, is_trusted in zip(batch["text"], batch["trusted"].to_pylist()):
                found = np.bincount(buckets_of(text.as_py().split()), minlength=BUCKETS)
                totals[0] += found
                if is_trusted:
                    totals[1] += found
        used = np.flatnonzero(totals[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(x) for x in (used, totals[0][used], totals[1][used])], ["bucket", "raw", "target"]
        )

    counts = (
        marked.select("text", "trusted")
        .mapInArrow(count, "bucket long, raw long, target long")
        .groupBy("bucket")
        .agg(F.sum("raw").alias("raw"), F.sum("target").alias("target"))
        .toPandas()
    )
    raw, target = np.zeros((2, BUCKETS))
    raw[counts["bucket"]], target[counts["bucket"]] = counts["raw"], counts["target"]
    expected = raw * (target.sum() / max(raw.sum(), 1))
    return np.log((target + PRIOR_COUNT) / (expected + PRIOR_COUNT))


def measure(ratios: np.ndarray, text: str | Column = "text") -> Column:
    """Struct of a text's counts and its mean log-likelihood ratio."""

    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = []
            for value in batch:
                words, counts = text_measures(value.as_py())
                ratio = float(ratios[buckets_of(words)].mean()) if words else 0.0
                rows.append((*counts, ratio))
            columns = zip(*rows) if rows else [[] for _ in VERDICT]
            yield pa.StructArray.from_arrays(
                [pa.array(c, f.type) for c, f in zip(columns, VERDICT)], fields=list(VERDICT)
            )

    kinds = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, ratio double"
    return F.arrow_udf(judge, kinds)(utf8(text))


def verdict(ratios: np.ndarray, text: str | Column = "text", least_ratio: float = LEAST_RATIO) -> Column:
    """Struct of a text's counts, ``ratio``, ``base_failed`` and ``kept``.

    The base rules reject texts of under ``MIN_WORDS`` words and texts of which
    over half the words lie in repeated three-word windows. Of the others,
    those whose word n-grams are much rarer in texts like the trusted ones than
    in the corpus are rejected: their log-likelihood ratio, a mean over the
    n-grams and so independent of length, is under ``least_ratio``. The same
    text always gets the same verdict. Null and empty texts have no words and
    are rejected.
    """
    found = measure(ratios, text)
    repeated = 100 * found["n_repeat_words"] > MAX_REPEATED_PERCENT * found["n_words"]
    failed = (found["n_words"] < MIN_WORDS) | repeated
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio"]
    return F.struct(
        *[found[name].alias(name) for name in names],
        failed.alias("base_failed"),
        (~failed & (found["ratio"] >= least_ratio)).alias("kept"),
    )


def judge_documents(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """``doc_id`` and the fields of ``verdict`` for each document.

    ``trusted_ids`` names the trusted documents in ``doc_id``; without any, no
    text is preferred. Repeated rows are judged alike.
    """
    return docs.select("doc_id", verdict(fit_ratios(docs, trusted_ids)).alias("verdict")).select("doc_id", "verdict.*")


def keep_good_documents(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose verdict is to keep them, with all columns."""
    return docs.where(verdict(fit_ratios(docs, trusted_ids))["kept"])
