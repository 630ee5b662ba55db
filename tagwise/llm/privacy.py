"""Personal data in texts, and words that give it away."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagwise.llm.documents import text_or_empty, utf8
from tagwise.session import checked_broadcast, materialize

# Identifiers, found from left to right without overlaps. Look-behinds and
# possessive repeats give the same matches as the plain patterns but keep the
# work linear in runs without a match.
EMAIL = (
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
KINDS = ("email", "ip", "card", "phone")
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"

WORD = r"[\p{L}]{3,}"
# A word needs this many texts with one identifier to count, and at least
# this share of all texts with the word must hold the identifier.
LEAST_TEXTS = 3
LEAST_CERTAINTY = 0.5
# Near copies have this share of their runs of five words in common, judged by up
# to so many runs. They are looked for among texts with the same mark.
RUN_WORDS = 5
SIMILARITY = 0.8
SKETCH_RUNS = 64
MARKS = 6
# Share of an identifier's information that a word discloses: from the first
# bound it is replaced by a placeholder, from the second it is removed.
GENERALISE = 0.6
REMOVE = 0.9
BROADCAST_WORDS = 100_000
BROADCAST_TEXTS = 200_000

SPANS = "array<struct<kind:string,start:int,end:int>>"


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(card: Column) -> Column:
    """Whether a card number's check digit is right."""
    digits = F.reverse(_digits(card))

    def value(at: Column) -> Column:
        digit = F.substring(digits, at, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return F.when(at % 2 == 0, doubled).otherwise(digit)

    places = F.transform(F.sequence(F.lit(1), F.length(digits)), value)
    return F.aggregate(places, F.lit(0), lambda total, x: total + x) % 10 == 0


def _spans(text: Column, kind: str, pattern: str | Column, valid=None) -> Column:
    """Where a pattern matches, from the lengths of the matches and of what lies between."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match")
    )
    parts = F.filter(parts, lambda x: x["match"].isNotNull())
    empty = F.lit(None).cast(SPANS)

    def add(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["before"])
        end = start + F.length(part["match"])
        span = F.array(F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end")))
        spans = F.concat(state["spans"], span)
        if valid is not None:
            spans = F.when(valid(part["match"]), spans).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.coalesce(empty, F.array().cast(SPANS)).alias("spans"))
    return F.aggregate(parts, start, add)["spans"]


def identifier_spans(text: Column) -> dict[str, Column]:
    """Spans of each kind of identifier in code points, end exclusive.

    An email address has a dotted domain; the parts of an IP address are at
    most 255; a card number has 16 to 19 digits and a right check digit; a
    phone number starts with a plus and has 8 to 15 digits.
    """
    none = F.array().cast(SPANS)
    with_digits = text.rlike("[0-9]")
    phone_digits = lambda m: F.length(_digits(m)).between(8, 15)
    return {
        "email": F.when(F.contains(text, F.lit("@")), _spans(text, "email", EMAIL)).otherwise(none),
        "ip": F.when(with_digits, _spans(text, "ip", IP, lambda m: m.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))).otherwise(none),
        "card": F.when(with_digits, _spans(text, "card", CARD, _passes_luhn)).otherwise(none),
        "phone": F.when(F.contains(text, F.lit("+")), _spans(text, "phone", PHONE, phone_digits)).otherwise(none),
    }


def _shared_texts(found: DataFrame) -> tuple[DataFrame, int]:
    """``text, identifiers, share`` of each row, and the number of distinct texts.

    Copies of a text have equal shares that add up to one, so a sum of shares
    counts distinct texts.
    """
    name = F.unhex(F.md5(utf8())).alias("name")
    names, _ = materialize(found.groupBy(name).agg(F.count("*").alias("copies")), "text-copies")
    copied = checked_broadcast(names.where("copies > 1"), limit=BROADCAST_TEXTS)
    texts = found.select("text", "identifiers", name).join(copied, "name", "left")
    return texts.select("text", "identifiers", (1 / F.coalesce("copies", F.lit(1))).alias("share")), names.count()


def _with_sketch(texts: DataFrame) -> DataFrame:
    """Add ``sketch``, the least hashes of each text's runs of five words; of all
    if there are few. The words pass through ``explode``, so that they are split
    once and not anew for each run."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\S+"), F.lit(0))
    last = F.greatest(F.size("split") - RUN_WORDS, F.lit(0))
    runs = F.transform(F.sequence(F.lit(0), last), lambda at: F.xxhash64(F.slice("split", at + 1, RUN_WORDS)))
    texts = texts.select("*", F.explode(F.array(words)).alias("split"))
    return texts.withColumn("sketch", F.slice(F.array_sort(F.array_distinct(runs)), 1, SKETCH_RUNS)).drop("split")


def _differing_texts(held: DataFrame) -> DataFrame:
    """``id, texts``: how many texts hold each identifier, near copies aside.

    A text has a mark from each of ``MARKS`` hash functions, which near copies
    mostly share. Among texts with one mark, each that is a near copy of the one
    before it is left out. The function that finds most of them counts.
    """
    marks = [F.array_min(F.transform("sketch", lambda run: F.xxhash64(run, F.lit(i)))) for i in range(MARKS)]
    marked = held.select("id", "sketch", F.posexplode(F.array(*marks)).alias("function", "mark")).distinct()
    before = F.lag("sketch").over(Window.partitionBy("id", "function", "mark").orderBy("sketch"))
    least = F.slice(F.array_sort(F.array_union("sketch", "before")), 1, SKETCH_RUNS)
    common = F.size(F.array_intersect(F.array_intersect("sketch", "before"), least))
    copy = F.coalesce(common >= SIMILARITY * F.size(least), F.lit(False))
    counts = marked.withColumn("before", before).groupBy("id", "function").agg(F.count_if(~copy).alias("texts"))
    return counts.groupBy("id").agg(F.min("texts").alias("texts"))


def disclosing_words(found: DataFrame) -> DataFrame:
    """``word, disclosure`` of words that reveal an identifier of the corpus.

    All words of a text outside its identifiers stand together with each of
    these; copies of a text count once. With ``p`` as shares of all distinct
    texts, a word discloses ``log(p(word, id) / (p(word) p(id))) / -log p(id)``
    of the identifier's information: 1 for a word that stands nowhere else, 0
    for one that is independent of it. The largest share over all identifiers
    counts. An identifier that every text holds has no information.

    In a large corpus every identifier is rare and nearly any word beside it
    tells something. So a word counts only if whoever reads it can expect the
    identifier (``LEAST_CERTAINTY``). Near copies with an identifier share all
    their words, so they tell nothing about texts without it: a word that such
    texts have too counts only if ``LEAST_TEXTS`` texts hold the identifier that
    aren't near copies of each other.
    """
    texts, documents = _shared_texts(found)
    ids = F.transform("identifiers", lambda s: F.substring("text", s["start"] + 1, s["end"] - s["start"]))
    holders = _with_sketch(texts.where(F.size("identifiers") > 0)).select(
        F.array_distinct(ids).alias("ids"), _words(_outside_identifiers()).alias("words"), "share", "sketch"
    )
    holders, _ = materialize(holders, "texts-with-identifiers")
    held = holders.select(F.explode("ids").alias("id"), "words", "share", "sketch")
    known = held.groupBy("id").agg(F.round(F.sum("share")).alias("id_count")).join(_differing_texts(held), "id")
    known, _ = materialize(known.where(F.col("id_count").between(LEAST_TEXTS, documents - 1)), "known-identifiers")
    pairs = (
        held.join(checked_broadcast(known, limit=BROADCAST_WORDS), "id")
        .select("id", "id_count", "texts", F.explode("words").alias("word"), "share")
        .groupBy("id", "id_count", "texts", "word")
        .agg(F.round(F.sum("share")).alias("together"))
        .where(F.col("together") >= LEAST_TEXTS)
    )
    pairs, _ = materialize(pairs, "identifier-words")
    outside = texts.select(_outside_identifiers().alias("text"), "share")
    counts = _words_of(outside, pairs.select("word").distinct(), "share").groupBy("word")
    counts = counts.agg(F.round(F.sum("share")).alias("word_count"))
    information = F.log(F.lit(float(documents)) / F.col("id_count"))
    shared = F.log(F.col("together") * F.lit(float(documents)) / (F.col("id_count") * F.col("word_count")))
    certain = pairs.join(counts, "word").where(F.col("together") >= LEAST_CERTAINTY * F.col("word_count"))
    certain = certain.where((F.col("texts") >= LEAST_TEXTS) | (F.col("together") == F.col("word_count")))
    disclosed = certain.groupBy("word").agg(F.max(shared / information).alias("disclosure"))
    return materialize(disclosed.where(F.col("disclosure") >= GENERALISE), "disclosing-words")[0]


def _words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))


def _outside_identifiers() -> Column:
    """The text with a blank for each identifier."""
    return _replaced(F.col("text"), F.col("identifiers"), lambda span: F.lit(" "))


def _words_of(docs: DataFrame, words: DataFrame, column: str) -> DataFrame:
    """``column`` and ``word`` for each document and each of ``words`` in it."""
    return docs.select(column, F.explode(_words(text_or_empty())).alias("word")).join(
        checked_broadcast(words, limit=BROADCAST_WORDS), "word", "left_semi"
    )


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``identifiers`` and ``spans`` of each document's text.

    ``identifiers`` holds email addresses, IP addresses, card and phone numbers
    by kind and place. ``spans`` adds words that corpus co-occurrence shows to
    disclose an identifier: ``clue`` for those to generalise, ``giveaway`` for
    those to remove, wherever they stand outside identifiers. Null texts become
    empty and have no spans. Repeated rows are treated alike. All columns of
    ``docs`` stay; any of these two names are replaced.
    """
    rows = docs.select(F.struct("*").alias("row"), text_or_empty().alias("text"))
    found = rows.withColumn("identifiers", F.concat(*identifier_spans(F.col("text")).values()))
    kept = [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in ("identifiers", "spans")]
    words = disclosing_words(found)
    if words.isEmpty():
        return found.select(*kept, "identifiers", F.col("identifiers").alias("spans"))
    # Texts are known by their hash, so rows without an id are covered too.
    found = found.withColumn("name", F.unhex(F.md5(utf8())))
    told = _words_of(found, words.select("word"), "name").distinct().join(words, "word")
    removed = F.col("disclosure") >= REMOVE
    told = told.groupBy("name").agg(
        F.array_sort(F.collect_set(F.when(~removed, F.col("word")))).alias("clues"),
        F.array_sort(F.collect_set(F.when(removed, F.col("word")))).alias("giveaways"),
    )
    told, _ = materialize(told, "disclosing-documents")
    joined = found.join(checked_broadcast(told, limit=BROADCAST_WORDS), "name", "left")

    def spans_of(kind: str, words: str) -> Column:
        pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join(words, "|"), F.lit(r")(?!\p{L})"))
        outside = lambda s: ~F.exists("identifiers", lambda i: (s["start"] < i["end"]) & (i["start"] < s["end"]))
        spans = F.filter(_spans(F.col("text"), kind, pattern), outside)
        return F.when(F.size(words) > 0, spans).otherwise(F.array().cast(SPANS))

    spans = F.concat("identifiers", spans_of("clue", "clues"), spans_of("giveaway", "giveaways"))
    return joined.select(*kept, "identifiers", spans.alias("spans"))


def written_spans(spans: str) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _replaced(text: Column, spans: Column, name: Callable[[Column], Column]) -> Column:
    """The text with ``name`` of each span in its place; of overlapping spans the first is named."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def replace(state: Column, span: Column) -> Column:
        own = F.when(span["start"] >= state["at"], name(span)).otherwise("")
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(span["end"], state["at"]).alias("at"), F.concat(state["out"], gap, own).alias("out"))

    def finish(state: Column) -> Column:
        return F.concat(state["out"], F.substring(text, state["at"] + 1, F.length(text)))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(ordered, start, replace, finish)).otherwise(text)


def redacted(text: str | Column, spans: str | Column) -> Column:
    """The text with identifiers and clues replaced by placeholders such as
    ``[email]`` and giveaways removed. Of overlapping spans the first is named."""

    def name(span: Column) -> Column:
        return F.when(span["kind"] == "giveaway", F.lit("")).otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))

    text, spans = (F.col(x) if isinstance(x, str) else x for x in (text, spans))
    return _replaced(text, spans, name)


def personal_data_report(docs: DataFrame) -> DataFrame:
    """``doc_id``, the count of each kind of identifier (``n_email, n_ip, n_card,
    n_phone``), a digest of the identifiers' spans and all spans as text."""
    found = find_personal_data(docs.select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("identifiers", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(written_spans("identifiers"), 256).alias("base_sha256"),
        written_spans("spans").alias("spans"),
    )


def redact_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with personal data taken out of ``text``, all columns kept.

    ``n_chars``, if there is such a column, is the length of the new text. A
    null text becomes empty.
    """
    found = find_personal_data(docs.select("doc_id", "text", F.struct("*").alias("row")))
    text = redacted("text", "spans")
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return found.select([changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])
