"""Licence scans and source comparison against plain Python. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from tagwise.llm import licenses, source_divergence
from tagwise.llm.license_texts import NOTICES, PHRASES

SCHEMA = "doc_id long, text string, lang string, source string, share string"
VOCABULARY = ["river", "Stone", "élan", "日本", "light", "walks", "haus", "ÉTÉ", "of"]


def documents() -> list[tuple]:
    draw = random.Random(5)
    rows = []
    for i in range(240):
        words = draw.choices(VOCABULARY[: 5 + i % 5], k=draw.randint(1, 9))
        rows.append((i, ", ".join(words), draw.choice(["en", "de", None]), draw.choice(["a", "b", "c", None]), "x"))
    rows += [(500 + i, "the River of light", "en", "a", None) for i in range(30)]
    return [*rows, rows[0], rows[0], (None, "river", "en", "b", "y"), (900, None, "fr", "a", "y"), (901, "", "fr", "z", "y")]


def compared(rows: list[tuple], least: int, top: int) -> list[tuple]:
    documents_with, used = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, _ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x60\x7B-\x7F]+", lower)
        documents_with[lang or ""].update(set(terms))
        used[lang or "", source or ""].update(terms)
    found = []
    for lang, counts in documents_with.items():
        kept = [term for term, n in counts.items() if n >= least]

        def shares(counter: Counter) -> dict:
            size = sum(counter[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (counter[t] + 2) // size for t in kept}

        own = {source: shares(c) for (at, source), c in used.items() if at == lang}
        every = shares(sum((c for (at, _), c in used.items() if at == lang), Counter()))
        apart = lambda p, q: (p - q) ** 2 // (p + q)
        for source, p in own.items():
            pairs = [(-sum(apart(p[t], q[t]) for t in kept), other) for other, q in own.items() if other != source]
            terms = [(-apart(p[t], every[t]), t) for t in kept if used[lang, source][t] and p[t] > every[t]]
            for part, items in ("pair", sorted(pairs)), ("term", sorted(terms)[:top]):
                found += [(lang, source, part, item, -value, i + 1) for i, (value, item) in enumerate(items)]
    return sorted(found)


def test_sources_are_compared_exactly(spark):
    rows = documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4)
    assert sorted(map(tuple, source_divergence.compare_sources(docs).collect())) == compared(rows, 10, 10)
    few = source_divergence.compare_sources(docs, least_documents=2, top_terms=3)
    assert sorted(map(tuple, few.collect())) == compared(rows, 2, 3)
    assert source_divergence.compare_sources(docs.limit(0)).collect() == []


NOTICE = NOTICES["mit"][0].split()
TEXTS = [
    None, "", "cc by", "CC-BY_NC cc by nc", "Under the MIT License; under the mit\nlicense. cc by nc",
    "underthe mit license", "é apache license, version 2.0 日本", "under the Kit license",
    " ".join(NOTICE[:20] + ["indeed"] + NOTICE[20:]), " ".join(NOTICE[:20] + NOTICE[22:]), " ".join(NOTICE[:25]),
    "gnu general public license version 3", "word " * 30_000 + "under the mit license",
]


def test_licence_phrases_and_notices(spark):
    rows = [(i, text, "en", "a", "x") for i, text in enumerate(TEXTS)]
    rows += [rows[4], (None, TEXTS[4], None, None, None)]
    found = licenses.scan_licenses(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert len(found) == len(rows)
    labels = {3: "cc-by-nc", 4: "cc-by-nc,mit", 6: "apache-2", 8: "mit", 9: "mit", 11: "gpl-3", 12: "mit"}
    for row in found:
        text = TEXTS[4] if row["doc_id"] is None else TEXTS[row["doc_id"]]
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        places = []
        for label, phrases in PHRASES.items():
            for phrase in (phrase.split() for phrase in phrases):
                places += [(i, label) for i in range(len(words)) if words[i : i + len(phrase)] == phrase]
        at = [place for place, _ in places]
        names = ",".join(sorted({label for _, label in places}))
        assert tuple(row)[1:6] == (len(words), len(at), min(at, default=None), max(at, default=None), names)
        assert row["labels"] == labels.get(4 if row["doc_id"] is None else row["doc_id"], "")
        assert 0 <= row["score"] <= 1 and (row["score"] >= 0.9) == bool(row["labels"])
    assert licenses.scan_licenses(spark.createDataFrame([], SCHEMA)).collect() == []
