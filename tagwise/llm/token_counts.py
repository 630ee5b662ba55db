"""Token counts of documents without tokenizing them whole."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.llm.documents import utf8
from tagwise.llm.words import Remembered

# A pre-token with the white space before it. Byte-level splitting never joins
# a character to white space that follows it, so counts of these parts add up.
PART = re.compile(rb"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
# Other white space (U+0085, U+00A0, U+1680, U+2000-200A, U+2028-2029, U+202F,
# U+205F, U+3000) before a plain space forms one run with it.
MIXED_SPACE = re.compile(
    rb"(?:\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80)[ \t-\r]"
)

def parts_of(text: bytes) -> list[bytes]:
    return [text] if MIXED_SPACE.search(text) else PART.findall(text)


@functools.cache
def piece_counts(tokenizer_path: str) -> Remembered:
    """Token counts of pre-tokens, kept by a worker from batch to batch."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    return Remembered(lambda part: len(tokenizer.encode(part.decode(), add_special_tokens=False)))


def count_tokens(tokenizer_path: str, text: str | Column = "text") -> Column:
    """Number of tokens that the tokenizer file gives for a whole text.

    A text is split into pre-tokens. A worker tokenizes each distinct one once,
    looks up the count of every pre-token of a document and sums them; token
    ids are never kept. Looking counts up inside the scan avoids shuffling the
    vocabulary of every document. Special strings in a text count as the
    tokenizer's default has it. Null and empty texts have 0 tokens.
    """

    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = piece_counts(tokenizer_path)
        for batch in batches:
            yield pa.array((sum(map(pieces.__getitem__, parts_of(x.as_py()))) for x in batch), pa.int64())

    return F.arrow_udf(count, "long")(utf8(text))


def document_token_counts(docs: DataFrame, tokenizer_path: str | None = None, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each document.

    ``tokenizer_path`` defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    Repeated rows are counted separately; other columns are ignored.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counted = docs.select(
        "doc_id", F.octet_length(utf8()).cast("long").alias("n_bytes"), count_tokens(path).alias("n_tokens")
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
