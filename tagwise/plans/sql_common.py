"""Common table expressions shared by the result SQL of the jobs.

The result SQL states, for DuckDB over the same tables registered as views
under their names, what each job returns. Tests run both and compare.
DuckDB's regular expressions are RE2, whose ``\\s`` is ASCII only, so Unicode
white space is spelled out as ``[\\s\\x{0B}\\x{85}\\p{Z}]``.
"""

# A run of non-white-space characters (Unicode white space ends it).
NOT_SPACE = r"[^\s\x{0B}\x{85}\p{Z}]"

# Distinct posts (rows sharing a post_id are copies) and the clean corpus.
POSTS = """
dp AS (SELECT DISTINCT post_id, user_id, ts, lang, text FROM posts),
cp AS (SELECT * FROM dp WHERE user_id IS NOT NULL)"""


def tokens_expr(text: str) -> str:
    """Lower-case a-z/_ runs of a text without its URLs and mentions."""
    return (
        f"regexp_extract_all(lower(regexp_replace(regexp_replace(coalesce({text}, ''), "
        f"'http{NOT_SPACE}+', '', 'g'), '@{NOT_SPACE}+', '', 'g')), '[a-z_]+')"
    )


def tags_expr(text: str) -> str:
    """Hashtags of a text, lower-cased, without '#'."""
    return f"regexp_extract_all(lower(coalesce({text}, '')), '#([a-z_]+)', 1)"


# Candidate content words with their class and lemma.
WORD_MAP = """
wl AS (SELECT DISTINCT word FROM word_list WHERE length(word) >= 3),
cand AS (SELECT word FROM wl WHERE word NOT IN (SELECT word FROM stop_words)),
wcls AS (
  SELECT c.word, p.penn_tag,
         CASE WHEN p.penn_tag LIKE 'J%' THEN 'a' WHEN p.penn_tag LIKE 'R%' THEN 'r'
              WHEN p.penn_tag LIKE 'V%' THEN 'v' ELSE 'n' END AS cls
  FROM cand c LEFT JOIN word_pos p ON p.word = c.word),
lm AS (SELECT DISTINCT word, pos, lemma FROM word_lemmas),
cmap AS (
  SELECT m.word, m.penn_tag, m.cls, coalesce(l.lemma, m.word) AS lemma
  FROM wcls m LEFT JOIN lm l ON l.word = m.word AND l.pos = m.cls)"""


def token_rows(source: str, keep: str = "post_id") -> str:
    """CTE ``tok``: one row per token occurrence of ``source`` (pos 0-based)."""
    return f"""
tk0 AS (SELECT {keep}, {tokens_expr('text')} AS toks FROM {source}),
tok AS (SELECT {keep}, unnest(toks) AS token, unnest(range(len(toks))) AS pos FROM tk0)"""


# CTE ``cw``: content-word occurrences of the tokens in ``tok``.
CONTENT_ROWS = """
cw AS (SELECT t.*, m.cls, m.lemma FROM tok t JOIN cmap m ON m.word = t.token)"""


def with_ctes(*parts: str) -> str:
    return "WITH " + ",".join(p.strip().rstrip(",") for p in parts if p.strip())
