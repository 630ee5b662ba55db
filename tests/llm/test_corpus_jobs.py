"""Corpus jobs against plain Python on small rows. All texts, labels, addresses
and numbers here are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from tagwise.llm import (
    exact_copies,
    near_copies,
    packing,
    pieces,
    privacy,
    quality,
    repeated_passages,
    suffixes,
    token_counts,
    toxicity,
    web_archive,
)

SCHEMA = "doc_id long, text string, kept string, content string"
WORDS = ["the", "river", "Haus", "élan", "stone", "of", "light", "number", "日本", "walks"]


def words(seed: int, count: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=count))


@pytest.fixture(scope="module")
def rows():
    """Null and empty texts, copies, repeated rows, a null id, a long text."""
    texts = [None, "", " \n", words(1, 120), words(1, 120).replace(" ", "\n "), words(2, 90), words(3, 9000)]
    texts += [words(4, 60) + " " + words(5, 80), words(6, 70) + " " + words(5, 80), "x" * 5000]
    found = [(i, text, "a", None) for i, text in enumerate(texts)]
    return [*found, found[5], (None, "hello there", None, "b")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("clashing", [False, True])
def test_exact_copies(docs, rows, clashing):
    weak = lambda text: exact_copies.F.substring(text, 1, 1).cast("binary")
    found = exact_copies.find_copies(docs, weak if clashing else exact_copies.content_hash).collect()
    plain = lambda text: re.sub(r"[\x20\x09-\x0D]", "", text or "")
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        own = [r for r in found if r["doc_id"] == doc_id][0]
        group = [(-len(t or ""), i is None, i) for i, t, *_ in rows if plain(t) == plain(text)]
        assert own["keep_id"] == min(group)[2] and own["group_size"] == len(group)
        assert own["kept"] == (min(group)[2] == doc_id)
        assert own["text_sha256"] == hashlib.sha256(plain(text).encode()).hexdigest()


def test_dropping_copies_keeps_columns_and_one_row_each(docs, rows):
    left = exact_copies.drop_copies(docs)
    assert left.columns == docs.columns
    assert left.count() == len({re.sub(r"[\x20\x09-\x0D]", "", t or "") for _, t, *_ in rows})


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    for row in token_counts.document_token_counts(docs).join(docs, "doc_id").collect():
        assert row["n_tokens"] == len(tokenizer.encode(row["text"] or "", add_special_tokens=False).ids)
    odd = ["a    b", "x<|endoftext|> y", "it's    \n\n z ", "\x1c\x1c a"]
    counts = token_counts.piece_counts(tokenizer_file("byte_bpe_50k.json"))
    for text in odd:
        own = sum(counts[part] for part in token_counts.parts_of(text.encode()))
        assert own == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_pieces_equal_the_library_and_decode(docs):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    for row in pieces.encode_documents(docs).join(docs, "doc_id").collect():
        assert row["ids"] == library.encode(row["text"] or "") and row["restored"]


def test_packing_tasks_take_no_token_ids(docs, capsys):
    packing.pack_documents(docs, with_ids=True).explain()
    packed = [line for line in capsys.readouterr().out.splitlines() if "FlatMapGroupsInPandas" in line]
    assert packed and "ids#" not in packed[0]


def test_packing_leaves_token_ids_in_place(spark, docs, capsys):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        packing.pack_documents(docs, with_ids=True).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning(row" in line]
    assert not moved


def test_packing_places_every_token_once(docs, rows):
    placed = packing.pack_documents(docs, with_ids=True).collect()
    assert {r["doc_id"] for r in placed} == {i for i, *_ in rows}
    sequences: dict[int, list] = {}
    for r in placed:
        assert len(r["ids"]) == 4 * r["length"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 4096


def test_packed_ids_equal_the_library(spark):
    from tokenizers import Tokenizer

    texts = [None, "", "The dog's, DOGS' day... x", "Élan, É́lan! ǅ. J\u030c, <|endoftext|>. a<|endoftext|> é<|endoftext|>"]
    texts += ["12,5% of it's-all. 'Sa, 'sa' #tag## \u00a0 naïve's?! 日本。日本, ﬁn.", "ΌΣΟΣ. ΣΑΣ, İstanbul! ß.", words(7, 6000)]
    alphabet = ["a", "B", "é", "'", "s", ".", ",", " ", "1", "\u0301", "<", "|", "日", "\n", "T", "#"]
    texts += ["".join(random.Random(seed).choices(alphabet, k=300)) for seed in range(40)]
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    cut = packing.cut_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path).collect()
    wanted = []
    for doc_id, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 4096)):
            part = ids[start : start + 4096]
            wanted.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
    assert sorted(tuple(r)[:5] for r in cut) == wanted


def test_packing_is_close_to_full():
    lengths = np.random.default_rng(1).integers(1, 4097, 20_000)
    sequence, _ = packing.pack_lengths(lengths)
    assert len(set(sequence)) <= 1.03 * lengths.sum() / 4096


def luhn(digits: str) -> bool:
    values = [int(d) * (1 + at % 2) for at, d in enumerate(reversed(digits))]
    return sum(v - 9 if v > 9 else v for v in values) % 10 == 0


def test_identifiers_equal_plain_patterns(spark):
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def spans(text: str) -> str:
        found = []
        for kind, pattern in patterns.items():
            for m in re.finditer(pattern, text):
                digits = re.sub("[^0-9]", "", m[0])
                right = {
                    "email": True,
                    "ip": all(int(x) < 256 for x in m[0].split(".")) if kind == "ip" else True,
                    "card": 16 <= len(digits) <= 19 and luhn(digits),
                    "phone": 8 <= len(digits) <= 15,
                }[kind]
                found += [f"{kind}:{m.start()}:{m.end()}"] * right
        return ",".join(found)

    pick = random.Random(1)
    texts = ["".join(pick.choices("0123456789 -.+@a_()é", k=60)) for _ in range(500)]
    texts += ["4111 1111 1111 1111", "a@b.c_x@y.zz a@b@c.de", "", "+1 (415) 555-1212 é"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in privacy.personal_data_report(rows).collect():
        assert row["base_sha256"] == hashlib.sha256(spans(texts[row["doc_id"]]).encode()).hexdigest()


def test_words_that_disclose_an_identifier_are_redacted(spark):
    texts = [f"write to joe.q@x.org or ask zorblatt {w}" for w in ("today", "now", "soon")]
    texts += ["I met Zorblatt here", "nothing of note", *[f"we write today {k}" for k in range(40)]]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    left = {r["doc_id"]: r for r in privacy.redact_documents(rows).collect()}
    assert "[email]" in left[0]["text"] and "joe" not in left[0]["text"]
    assert "Zorblatt" not in left[3]["text"] and left[4]["text"] == "nothing of note" and left[4]["spans"] == 1


def test_copies_do_not_hide_disclosing_words(spark):
    texts = [f"write to joe.q@x.org or ask zorblatt {w}" for w in ("today", "now", "soon")] * 100
    texts += [f"we write or ask today {k}" for k in range(100)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = [r["text"] for r in privacy.redact_documents(rows).collect()]
    assert not any("zorblatt" in text for text in left) and sum("ask" in text for text in left) == 400


@pytest.mark.parametrize("footer", [False, True])
def test_words_far_from_an_identifier_disclose_it(spark, footer):
    """Far away in the text, or in a footer that is the same in all texts."""
    common = "we write about the river and the stone and the light of the house " * 3
    texts = [f"{k} {common} ask zorblatt or joe.q@x.org {common}" if footer else f"zorblatt {common} {k} joe.q@x.org" for k in range(9)]
    texts += [f"{common} ask or tell {k}" for k in range(90)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = [r["text"] for r in privacy.redact_documents(rows).collect()]
    assert not any("zorblatt" in text for text in left) and all(common in text for text in left)


def test_near_copies_with_an_address_cost_other_texts_no_word(spark):
    """Words of a text and of its near copies are no secret of the address in them."""
    draw = random.Random(3)
    vocabulary = ["".join(draw.choices("abcdefghij", k=6)) for _ in range(3000)]
    rows = [(i, " ".join(draw.choices(vocabulary, k=60))) for i in range(1500)]
    common = draw.choices(vocabulary, k=80)
    for i in range(3):
        rows.append((2000 + i, " ".join([*common[: 70 + i], "made.up@example.org", draw.choice(vocabulary)])))
    # A name that stands only beside its address, in texts that differ.
    for i in range(4):
        beside = draw.choices(vocabulary, k=40)
        rows.append((3000 + i, " ".join([*beside, "Zebedee zeb@example.org", *draw.choices(vocabulary, k=40)])))
    rows.append((None, "Nobody knows Zebedee here"))
    docs = spark.createDataFrame([(*row, "x", "y") for row in rows], "doc_id long, text string, clues string, name string")
    left = {row["doc_id"]: row["text"] for row in privacy.redact_documents(docs).collect()}
    for doc_id, text in rows:
        if doc_id is not None and doc_id < 2000:
            assert left[doc_id] == text
        elif doc_id is None or doc_id >= 3000:
            assert "Zebedee" not in left[doc_id]
        else:
            assert left[doc_id] == text.replace("made.up@example.org", "[email]")
    found = privacy.find_personal_data(docs)
    assert found.columns == ["doc_id", "text", "clues", "name", "identifiers", "spans"]
    assert {row["clues"] for row in found.collect()} == {"x"}


def test_suffix_array():
    pick = random.Random(2)
    for _ in range(300):
        text = bytes(pick.choices(b"ab\n", k=pick.randint(0, 40)))
        assert suffixes.suffix_array(text, 100) == sorted(range(len(text)), key=lambda at: text[at:])


def test_suffixes_with_equal_starts_share_a_rank():
    order, rank = suffixes.ranked_suffixes(b"abcabcabd", 2)
    assert order.tolist() == [0, 3, 6, 1, 4, 7, 2, 5, 8]
    assert rank[0] == rank[3] == rank[6] < rank[1] == rank[4] < rank[7] < rank[2] == rank[5] < rank[8]


def test_equal_parts_are_split_into_windows_once(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "FREQUENT", 5)
    counted, write = {}, repeated_passages.materialize

    def counting(df, label):
        written = write(df, label)
        counted[label] = written[0].count()
        return written

    monkeypatch.setattr(repeated_passages, "materialize", counting)
    found = []
    for copies in (20, 60):
        rows = [(k, f"{words(1, 80)} {k}") for k in range(copies)]
        repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
        found.append(counted["frequent-windows"])
    assert found[0] > 0 and found[1] - found[0] < 40 * 100


@pytest.mark.parametrize("frequent", [2_000, 5])
def test_repeated_passages(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
    passages = [words(90 + k, 40) for k in range(3)]
    texts = [words(k, 20) + passages[k % 3][k % 7 :] + words(900 + k, 9) for k in range(40)]
    texts += [None, "", "ab " * 200, passages[0] * 2, texts[3]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {r["doc_id"]: r for r in repeated_passages.remove_repeats(rows).collect()}
    seen: set[bytes] = set()
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        kept = bytes(x for x, g in zip(data, gone) if not g)
        assert found[doc_id]["kept_sha256"] == hashlib.sha256(kept).hexdigest()
        assert found[doc_id]["n_removed"] == sum(gone)


@pytest.mark.parametrize("frequent", [2_000, 1])
def test_repeated_rows_keep_their_text(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
    same, unnamed, shared = words(1, 60), words(2, 60), words(3, 60)
    texts = [(1, same), (1, same), (2, same), (None, unnamed), (None, unnamed)]
    texts += [(None, shared + " one"), (None, shared + " two")]
    rows = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    found = [(r["doc_id"], bytes(r["kept"]).decode()) for r in repeated_passages.remove_repeats(rows, with_text=True).collect()]
    assert Counter(found)[1, same] == 2 and Counter(found)[2, ""] == 1
    assert Counter(found)[None, unnamed] == 2
    assert sum(shared in kept for _, kept in found) == 1


def test_toxicity_is_learned_from_document_labels(spark):
    texts = [(k, ". ".join(words(31 * k + s, 8) for s in range(6)) + (". you grobnik" if k % 4 == 0 else "")) for k in range(400)]
    rows = spark.createDataFrame([*texts, (400, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id long, toxic int")
    held = [r for r in toxicity.score_documents(rows, labels).collect() if r["held_out"]]
    assert len(held) > 80 and all(r["predicted"] == (r["doc_id"] % 4 == 0 and r["doc_id"] < 400) for r in held)
    model = toxicity.fit_toxicity(rows, labels)
    assert rows.where("doc_id = 0").select(toxicity.toxic_sentences(model)).first()[0] == ["you grobnik"]
    long = ". ".join(words(k, 8) for k in range(20_000))
    assert model.score(long.encode()) < 0.1 and model.score(f"{long}. you grobnik".encode()) > toxicity.TOXIC_SCORE


def test_quality(spark, docs):
    numbered = lambda k: " ".join(f"{w}{at % 9}" for at, w in enumerate(words(k, 120).split()))
    texts = [(k, numbered(k) if k % 5 else " | ".join(f"{w}$$$" for w in numbered(k).split())) for k in range(300)]
    rows = spark.createDataFrame([*texts, (300, None), (301, "a b c " * 40)], "doc_id long, text string")
    trusted = spark.createDataFrame([(k,) for k in range(0, 300) if k % 5 and k % 2], "doc_id long")
    found = {r["doc_id"]: r for r in quality.judge_documents(rows, trusted).collect()}
    assert all(found[k]["kept"] == bool(k % 5) for k in range(300))
    assert found[300]["base_failed"] and found[301]["n_repeat_words"] == 120 and found[301]["base_failed"]
    assert quality.text_measures("né #a\nx\nx\n\n".encode())[1] == (4, 6, 1, 1, 0)


def test_archive_round_trip(spark, tmp_path):
    body = "é\r\n\r\nWARC/1.1\r\n" * 20
    rows = [(1, "http://a b\n", "x" * 200), (2, None, "x" * 200), (3, "u", body), (4, "u", body)]
    rows += [(5, "u", None), (6, "u", "short"), (7, "u", "short"), (None, "u", "x" * 200)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    web_archive.write_archive(pages, f"{tmp_path}/archive")
    records = web_archive.read_archive(spark, f"{tmp_path}/archive")
    found = {r["page_id"]: r for r in web_archive.restore_records(records).collect()}
    assert {i: r["payload"] for i, r in found.items()} == {i: html or "" for i, _, html in rows}
    assert {i: r["refers_to"] for i, r in found.items() if r["record_type"] == "revisit"} == {2: 1, 4: 3}


def test_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(3)
    hashes = np.sort(draw.integers(0, 2**63, 300).astype(np.uint64))
    own = draw.integers(1, 30, 300)
    other = np.where(np.arange(300) < 60, draw.integers(1, 60, 300), own)
    agreed = []
    for k in range(40):
        names = near_copies.mix(hashes + np.uint64(k))
        first, second = near_copies.bag_signatures([(names, own), (names, other)])
        agreed.append((first == second).mean())
    assert abs(np.mean(agreed) - np.minimum(own, other).sum() / np.maximum(own, other).sum()) < 0.03


def test_outlines_rule_out_no_similar_texts():
    draw = np.random.default_rng(4)
    ruled_out = 0
    for changed in range(0, 300, 5):
        own = np.unique(draw.integers(0, 2**63, 300).astype(np.uint64))
        other = np.r_[own[changed:], draw.integers(0, 2**63, changed).astype(np.uint64)]
        counts = draw.integers(1, 3, 300)
        counts[-1] = 400
        for weights in (counts, np.ones(300, int)):
            bags = [(own, weights), (other, np.r_[weights[changed:], weights[:changed]])]
            words, common = 2 * weights.sum(), weights[changed:].sum()
            alike = near_copies.may_be_similar(*(near_copies.outline(*bag) for bag in bags), words, 0.8)
            assert alike or common / (words - common) < 0.8
            ruled_out += not alike
    assert ruled_out > 40


def test_near_copies(spark):
    def edited(seed: int, at: int) -> str:
        text = " ".join(f"{w}{i % 13}" for i, w in enumerate(words(seed, 200).split())).split()
        return " ".join([*text[:at], "changed", *text[at + 1 :]])

    rows = [(10 * seed + k, edited(seed, 20 * k + 5)) for seed in range(5) for k in range(6)]
    rows += [(100, None), (101, ""), (102, "one two"), (103, "one two"), (104, words(77, 200))]
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, class_id long")
    found = {r["doc_id"]: (r["class_id"], r["class_size"]) for r in near_copies.group_near_copies(docs).collect()}
    assert all(found[i] == (i // 10 * 10, 6) for i, _ in rows if i < 50)
    assert [found[i] for i in range(100, 105)] == [(100, 1), (101, 1), (102, 2), (102, 2), (104, 1)]
    left = near_copies.drop_near_copies(docs)
    assert left.columns == docs.columns and left.count() == 9


def test_near_copies_without_an_id(spark):
    text = " ".join(f"w{k}" for k in range(200))
    rows = [(7, text), (None, f"{text} more"), (None, f"{text} other"), (None, None), (None, "alone here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = [(r["doc_id"], r["class_id"], r["class_size"]) for r in near_copies.group_near_copies(docs).collect()]
    assert Counter(found) == {(7, 7, 3): 1, (None, 7, 3): 2, (None, None, 1): 2}


def test_near_copies_equal_brute_force(spark):
    draw = random.Random(5)
    texts = []
    for family in range(4):
        base = [f"w{family}x{k}" for k in range(120)]
        for _ in range(25):
            words = list(base)
            for at in draw.sample(range(120), draw.choice([0, 1, 2, 3, 4, 6])):
                words[at] = f"new{draw.random()}"
            texts.append(" ".join(words))
    bags = []
    for text in texts:
        words = text.split()
        bags.append(Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4)))
    expected = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if (bags[a] & bags[b]).total() >= 0.8 * (bags[a] | bags[b]).total() and expected[a] != expected[b]:
                low, high = sorted((expected[a], expected[b]))
                expected = [low if root == high else root for root in expected]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_copies.group_near_copies(docs).collect()}
    assert len(set(expected)) > 4
    assert [found[k] for k in range(len(texts))] == expected


def test_empty_tables(empty, spark):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    results = [
        exact_copies.find_copies(empty),
        exact_copies.drop_copies(empty),
        token_counts.document_token_counts(empty),
        pieces.encode_documents(empty),
        packing.pack_documents(empty),
        privacy.personal_data_report(empty),
        repeated_passages.remove_repeats(empty),
        toxicity.score_documents(empty, labels),
        quality.judge_documents(empty, labels),
        near_copies.group_near_copies(empty),
        web_archive.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
