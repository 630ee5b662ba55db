"""Toxicity of documents, learned from document labels and found in sentences."""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagwise.llm.documents import utf8
from tagwise.llm.words import Remembered
from tagwise.session import materialize

# Labelled documents that the model is fitted on, at most.
FIT_DOCUMENTS = 20_000
# Words that the model weighs: the most telling ones that enough documents hold.
MAX_WORDS = 4_000
LEAST_DOCUMENTS = 8
LEAST_EVIDENCE = 20.0
TOXIC_SCORE = 0.7

SENTENCE_END = re.compile(rb"[.!?\n]+")
WORD = re.compile(rb"[a-z\x80-\xff']+")


def features_of(word: bytes) -> list[bytes]:
    """The word and its beginnings, which inflected and joined forms share."""
    letters = word.decode(errors="ignore")
    return [word, *(letters[:n].encode() + b"*" for n in (4, 5, 6) if len(letters) >= n)]


def sentences_of(text: bytes) -> list[bytes]:
    """Non-blank sentences in lower case (ASCII letters)."""
    return [s for s in SENTENCE_END.split(text.lower()) if s.strip()]


@dataclass(frozen=True)
class ToxicityModel:
    """A bias and a weight per feature; a sentence's log odds are their sum."""

    bias: float
    weights: dict[bytes, float]

    @functools.cached_property
    def word_weights(self) -> Remembered:
        return Remembered(lambda word: sum(self.weights.get(f, 0.0) for f in features_of(word)))

    def sentence_logits(self, text: bytes) -> list[float]:
        weight = self.word_weights.__getitem__
        return [self.bias + sum(map(weight, set(WORD.findall(s)))) for s in sentences_of(text)]

    def score(self, text: bytes) -> float:
        """Noisy-or: a text is toxic unless each of its sentences is clean.

        The bias counts once for the text. A sentence adds what its words put on
        top of it, so sentences without telling words add nothing, however many.
        """
        least = np.logaddexp(0, self.bias)
        added = np.logaddexp(0, np.array(self.sentence_logits(text))) - least
        return float(-np.expm1(-least - np.maximum(added, 0).sum()))


def telling_words(sample: DataFrame) -> list[bytes]:
    """Words whose documents are toxic much more or less often than others.

    Evidence is the G statistic of each word's two-by-two table of documents.
    """

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                (word, toxic)
                for text, toxic in zip(batch["text"], batch["toxic"].to_pylist())
                for word in {f for w in set(WORD.findall(text.as_py().lower())) for f in features_of(w)}
            ]
            yield pa.RecordBatch.from_arrays(
                [pa.array([w for w, _ in rows], pa.binary()), pa.array([t for _, t in rows], pa.int32())],
                ["word", "toxic"],
            )

    totals = sample.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
    all_docs, all_toxic = totals["n"], totals["toxic"] or 0
    if not 0 < all_toxic < all_docs:
        return []
    both, n = F.col("both").cast("double"), F.col("docs").cast("double")

    def term(seen: Column, rows: Column, toxic_share: float) -> Column:
        return F.when(seen > 0, seen * F.log(seen / (rows * toxic_share))).otherwise(0.0)

    share = all_toxic / all_docs
    evidence = 2 * (
        term(both, n, share)
        + term(n - both, n, 1 - share)
        + term(all_toxic - both, all_docs - n, share)
        + term(all_docs - n - all_toxic + both, all_docs - n, 1 - share)
    )
    counts = sample.mapInArrow(words, "word binary, toxic int").groupBy("word")
    chosen = (
        counts.agg(F.count("*").alias("docs"), F.sum("toxic").alias("both"))
        .where(F.col("docs") >= LEAST_DOCUMENTS)
        .select("word", evidence.alias("evidence"))
        .where(F.col("evidence") >= LEAST_EVIDENCE)
        .orderBy(F.desc("evidence"), "word")
        .limit(MAX_WORDS)
    )
    return [bytes(r["word"]) for r in chosen.collect()]


def fit_toxicity(docs: DataFrame, labels: DataFrame, documents: int = FIT_DOCUMENTS) -> ToxicityModel:
    """Fit sentence scores to document labels (``doc_id, toxic``).

    At most ``documents`` labelled documents are used, chosen by a hash of their
    id. Spark reduces each to the telling words of its sentences, which is what
    the driver fits. Labels of a repeated id count as toxic if one of them is.
    Without documents of both kinds every text scores the same.
    """
    chosen = (
        labels.where("doc_id is not null and toxic is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(documents)
    )
    sample, _ = materialize(
        docs.select("doc_id", utf8().alias("text")).join(F.broadcast(chosen), "doc_id").select("text", "toxic"),
        "toxicity-sample",
    )
    words = telling_words(sample)
    number = {word: at for at, word in enumerate(words)}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sentences without a telling word are left out."""
        for batch in batches:
            found = []
            for text in batch["text"]:
                sentences = [
                    [number[f] for w in set(WORD.findall(s)) for f in features_of(w) if f in number]
                    for s in sentences_of(text.as_py())
                ]
                found.append([s for s in sentences if s])
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.list_(pa.list_(pa.int32()))), batch["toxic"]], ["sentences", "toxic"]
            )

    rows = sample.mapInArrow(encode, "sentences array<array<int>>, toxic int").toPandas()
    bias, weights = fit_noisy_or(rows, len(words))
    return ToxicityModel(bias, dict(zip(words, weights.tolist())))


def fit_noisy_or(rows: pd.DataFrame, words: int, rounds: int = 400, decay: float = 2e-5) -> tuple[float, np.ndarray]:
    """Maximum likelihood of document labels under a noisy-or of sentences.

    Gradient steps with per-weight scaling (Adam) on all documents at once.
    """
    toxic = rows["toxic"].to_numpy(float)
    if not len(rows):
        return 0.0, np.zeros(words)
    sentences = [(doc, s) for doc, told in enumerate(rows["sentences"]) for s in told]
    doc_of = np.array([d for d, _ in sentences], int)
    sizes = [len(s) for _, s in sentences]
    sentence_of = np.repeat(np.arange(len(sentences)), sizes)
    word_of = np.concatenate([np.asarray(s, int) for _, s in sentences]) if sentences else np.array([], int)

    at = np.zeros(words + 1)
    at[-1] = -3.0
    mean, square = np.zeros_like(at), np.zeros_like(at)
    for step in range(1, rounds + 1):
        bias = at[-1]
        told = np.bincount(sentence_of, at[word_of], len(sentences))
        least, added = np.logaddexp(0, bias), np.logaddexp(0, bias + told) - np.logaddexp(0, bias)
        clean = least + np.bincount(doc_of, np.maximum(added, 0), len(rows))
        # Derivative of a document's log likelihood per unit of sentence score.
        pull = np.where(toxic > 0, 1 / np.maximum(np.expm1(clean), 1e-9), -1.0)
        share = 1 / (1 + np.exp(-bias))
        per_sentence = np.where(told >= 0, pull[doc_of] / (1 + np.exp(-bias - told)), 0.0)
        slope = np.empty_like(at)
        slope[:-1] = np.bincount(word_of, per_sentence[sentence_of], words)
        slope[-1] = per_sentence.sum() + share * (pull.sum() - pull[doc_of[told >= 0]].sum())
        slope = slope / len(rows) - decay * np.append(at[:-1], 0)
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        at += 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return float(at[-1]), at[:-1]


def toxicity_score(model: ToxicityModel, text: str | Column = "text") -> Column:
    """Probability that a whole text is toxic; null and empty texts get one too."""

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([model.score(text.as_py()) for text in batch], pa.float64())

    return F.arrow_udf(score, "double")(utf8(text))


def toxic_sentences(model: ToxicityModel, text: str | Column = "text", least: float = 0.5) -> Column:
    """The sentences, in lower case, that are toxic by themselves."""

    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bound = np.log(least / (1 - least))
        for batch in batches:
            yield pa.array(
                [
                    [
                        s.strip().decode()
                        for s, logit in zip(sentences_of(t), model.sentence_logits(t))
                        if logit >= bound
                    ]
                    for t in (x.as_py() for x in batch)
                ],
                pa.list_(pa.string()),
            )

    return F.arrow_udf(find, "array<string>")(utf8(text))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each document.

    A third of all ids, by the checksum of the id, is held out: their labels
    are never learned from. Nothing but the text enters a score. Repeated rows
    score the same; a null id is not held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = fit_toxicity(docs, labels.where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_SCORE).cast("int"))
