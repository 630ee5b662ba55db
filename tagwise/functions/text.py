"""Text cleaning, hashtag and token extraction as Spark column expressions.

All patterns run in the JVM (Java regular expressions) so they stay inside
whole-stage code generation; none needs a Python UDF. ``(?U)`` makes ``\\s``
and ``\\S`` follow Unicode white space (no-break space included), as the
cleaning rules require.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hashtag in lower-cased text: '#' then the longest run of ASCII a-z or '_'.
HASHTAG_PATTERN = r"#([a-z_]+)"
# A URL: 'http' and the run of non-white-space characters right after it.
URL_PATTERN = r"(?U)http\S+"
# A mention (or the domain part of an e-mail address): '@' and its run.
MENTION_PATTERN = r"(?U)@\S+"
# A word token: a maximal run of ASCII a-z or '_' in lower-cased text.
TOKEN_PATTERN = r"[a-z_]+"
# Everything the normalizer blanks: any code point but '#', '_' and a-z.
NOT_TAG_CHAR_PATTERN = r"[^#_a-z]"
# A raw stream hashtag: '#' and the longest run of Unicode letters, digits, '_'.
RAW_STREAM_TAG_PATTERN = r"#[\p{L}\p{N}_]+"
# A stream hashtag key after cleaning: '#' then one or more of a-z and '_'.
STREAM_KEY_PATTERN = r"^#[a-z_]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_text(text: Column | str) -> Column:
    """Lower-case, then turn every character other than '#', '_' and a-z into
    one space. Runs of spaces stay; null stays null."""
    return F.regexp_replace(F.lower(_col(text)), NOT_TAG_CHAR_PATTERN, " ")


def hashtags(text: Column | str) -> Column:
    """Hashtags of a text in order, lower-cased, without '#', repeats kept.

    Null text gives the empty array."""
    lowered = F.lower(F.coalesce(_col(text), F.lit("")))
    return F.regexp_extract_all(lowered, F.lit(HASHTAG_PATTERN), 1)


def strip_urls_mentions(text: Column | str) -> Column:
    """Delete each 'http...' run, then each '@...' run (case-sensitive)."""
    no_urls = F.regexp_replace(_col(text), URL_PATTERN, "")
    return F.regexp_replace(no_urls, MENTION_PATTERN, "")


def tokens(text: Column | str) -> Column:
    """Lower-case word tokens of a text without its URLs and mentions.

    Null text gives the empty array."""
    stripped = strip_urls_mentions(F.coalesce(_col(text), F.lit("")))
    return F.regexp_extract_all(F.lower(stripped), F.lit(TOKEN_PATTERN), 0)


def long_tokens(text: Column | str, min_len: int = 5) -> Column:
    """Tokens of at least ``min_len`` characters, in order."""
    return F.filter(tokens(text), lambda w: F.length(w) >= min_len)


def stream_tag_keys(text: Column | str, compat: bool = False) -> Column:
    """Hashtag keys of a streamed status, '#' kept.

    Raw '#word' runs (Unicode letters, digits, '_') are joined with single
    spaces, lower-cased, every character other than '#', '_' and a-z becomes a
    space, the result is split at each single space, and only pieces that are
    '#' followed by a-z or '_' are kept. Digits therefore end a key
    ('#covid19' gives '#covid') and a key starting with a digit vanishes.
    With ``compat`` every piece is kept, empty ones and fragments included."""
    raw = F.regexp_extract_all(
        F.coalesce(_col(text), F.lit("")), F.lit(RAW_STREAM_TAG_PATTERN), 0
    )
    cleaned = normalize_text(F.array_join(raw, " "))
    pieces = F.split(cleaned, " ", -1)
    if compat:
        return F.when(F.size(raw) > 0, pieces).otherwise(F.array().cast("array<string>"))
    return F.filter(pieces, lambda p: p.rlike(STREAM_KEY_PATTERN))


def pos_class(penn_tag: Column | str) -> Column:
    """Word class of a Penn tag: J -> 'a', R -> 'r', V -> 'v', otherwise 'n'
    (also for words without a tag)."""
    tag = _col(penn_tag)
    return (
        F.when(tag.startswith("J"), F.lit("a"))
        .when(tag.startswith("R"), F.lit("r"))
        .when(tag.startswith("V"), F.lit("v"))
        .otherwise(F.lit("n"))
    )


def normalize_username(name: Column | str) -> Column:
    """Request username as a lookup key: Unicode white space trimmed at both
    ends, one leading '@' removed, lower-cased. Empty results become null."""
    trimmed = F.regexp_replace(_col(name), r"(?U)^\s+|\s+\z", "")
    key = F.lower(F.regexp_replace(trimmed, r"^@", ""))
    return F.when(key != "", key)
