"""Encoding texts as subword pieces of a SentencePiece model, and decoding them."""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.llm.documents import utf8
from tagwise.llm.words import Remembered

SPACE = "▁"  # stands for a space in pieces
# No piece goes on over a space after another character, or over a line break.
PART = re.compile(rb"\n+| +[^ \n]*|[^ \n]+")


class PieceModel:
    """Pieces of a byte-pair model with byte fallback, found by one automaton.

    An Aho-Corasick automaton over all pieces reads a text once and reports, by
    its output links, every piece that ends at each position. A piece may end a
    position's best path if merging it with the path's last piece would give
    just these two again; of all paths to a position exactly one is made of
    such pairs, and it is the model's own segmentation.
    """

    def __init__(self, path: str):
        import ahocorasick
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.vocab_size())
        self.bytes_at = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.piece = {i: model.id_to_piece(i) for i in plain}
        self.number = {piece: i for i, piece in self.piece.items()}
        self.score = {piece: model.get_score(i) for i, piece in self.piece.items()}
        if any("\n" in p or SPACE in p.lstrip(SPACE) for p in self.score):
            raise ValueError("pieces that go on over spaces or line breaks are not supported")
        self.letters = {piece for piece in self.number if len(piece) == 1}
        self.automaton = ahocorasick.Automaton()
        for i, piece in self.piece.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.fits = Remembered(self._fits, limit=1_000_000)
        self.encoded = Remembered(self._encode_part, limit=400_000)
        self.text_of = {i: piece.replace(SPACE, " ").encode() for i, piece in self.piece.items()}
        self.text_of |= {i: bytes([byte]) for byte, i in self.bytes_at.items()}

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best neighbours, leftmost first."""
        parts = list(text)
        while True:
            joined = [(-self.score[a + b], at) for at, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
            if not joined:
                return parts
            at = min(joined)[1]
            parts[at : at + 2] = [parts[at] + parts[at + 1]]

    def _fits(self, pair: int) -> bool:
        before, piece = pair >> 32, self.piece[pair & 0xFFFFFFFF]
        pieces = [self.piece[before - 1], piece] if before else [piece]
        return self.merged("".join(pieces)) == pieces

    def segment(self, text: str) -> list[int | str]:
        """Ids of the pieces of a text, and its characters that are in none."""
        # The best path to each position ends with this piece, which starts there.
        # Numbers are ids plus 1; 0 stands for the start or an unknown character.
        last: list = [None] * (len(text) + 1)
        starts = [0] * (len(text) + 1)
        last[0] = 0
        if not self.letters.issuperset(text):
            for at, letter in enumerate(text):
                if letter not in self.letters:
                    last[at + 1], starts[at + 1] = 0, at
        fits = self.fits
        for end, (piece, length) in self.automaton.iter(text):
            if last[end + 1] is None:
                start = end + 1 - length
                before = last[start]
                if before is not None and fits[before << 32 | piece]:
                    last[end + 1], starts[end + 1] = piece + 1, start
        path, end = [], len(text)
        while end:
            path.append(last[end] - 1 if last[end] else text[starts[end] : end])
            end = starts[end]
        return path[::-1]

    def _encode_part(self, part: bytes) -> bytes:
        ids: list[int] = []
        for piece in self.segment(part.decode().replace(" ", SPACE)):
            ids.extend([piece] if isinstance(piece, int) else [self.bytes_at[b] for b in piece.encode()])
        return np.array(ids, "<i4").tobytes()

    def encode(self, text: bytes) -> bytes:
        """Ids as 32-bit integers; a text starts as if a space stood before it."""
        if not text:
            return b""
        return b"".join(map(self.encoded.__getitem__, PART.findall(b" " + text.replace(SPACE.encode(), b" "))))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.text_of.__getitem__, ids)).removeprefix(b" ").decode(errors="replace")


@functools.cache
def load_pieces(path: str) -> PieceModel:
    return PieceModel(path)


def encode_pieces(model_path: str, text: str | Column = "text") -> Column:
    """Piece ids of a whole text, as the model's library gives them without
    begin and end ids. Null and empty texts have none."""

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_pieces(model_path)
        for batch in batches:
            found = [model.encode(x.as_py()) for x in batch]
            ends = np.cumsum([0, *(len(x) // 4 for x in found)]).astype(np.int32)
            yield pa.ListArray.from_arrays(ends, np.frombuffer(b"".join(found), "<i4"))

    return F.arrow_udf(encode, "array<int>")(utf8(text))


def decode_pieces(model_path: str, ids: str | Column) -> Column:
    """The text that piece ids stand for. Null ids give an empty text."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = load_pieces(model_path)
        for batch in batches:
            yield pa.array([model.decode(x.as_py() or []) for x in batch], pa.string())

    return F.arrow_udf(decode, "string")(ids)


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``doc_id, n_pieces, ids, restored`` for each document.

    ``restored`` tells whether decoding ``ids`` gives the text back; it does not
    where the text itself holds the character that stands for a space.
    ``model_path`` defaults to ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.
    """
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = docs.select("doc_id", "text", encode_pieces(path).alias("ids"))
    same = decode_pieces(path, "ids") == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", same.alias("restored"))
