"""Result SQL (DuckDB): what the per-post text jobs return."""

from tagwise.plans.sql_common import (
    CONTENT_ROWS,
    NOT_SPACE,
    POSTS,
    WORD_MAP,
    tags_expr,
    token_rows,
    tokens_expr,
    with_ctes,
)

NORMALIZED_TEXT = (
    with_ctes(POSTS)
    + " SELECT post_id, regexp_replace(lower(text), '[^#_a-z]', ' ', 'g') AS clean FROM dp"
)

POST_HASHTAGS = with_ctes(POSTS) + f" SELECT post_id, {tags_expr('text')} AS tags FROM dp"

STRIPPED_TEXT = (
    with_ctes(POSTS)
    + f" SELECT post_id, regexp_replace(regexp_replace(text, 'http{NOT_SPACE}+', '', 'g'),"
    f" '@{NOT_SPACE}+', '', 'g') AS stripped FROM dp"
)

POST_TOKENS = with_ctes(POSTS) + f" SELECT post_id, {tokens_expr('text')} AS tokens FROM dp"

LONG_TOKENS = (
    with_ctes(POSTS)
    + f" SELECT post_id, list_filter({tokens_expr("text")}, lambda w: length(w) >= 5) AS words FROM dp"
)


def _per_post(source_cte: str, value: str, where: str, name: str) -> str:
    return f"""
SELECT d.post_id, coalesce(x.v, []::VARCHAR[]) AS {name}
FROM dp d LEFT JOIN (
  SELECT post_id, list({value} ORDER BY pos) AS v FROM {source_cte} WHERE {where} GROUP BY post_id
) x ON x.post_id = d.post_id"""


DICTIONARY_TOKENS = with_ctes(POSTS, WORD_MAP, token_rows("dp")) + _per_post(
    "tok", "token", "token IN (SELECT word FROM wl)", "words"
)

STOP_WORDS_REMOVED = with_ctes(POSTS, token_rows("dp")) + _per_post(
    "tok", "token", "token NOT IN (SELECT word FROM stop_words)", "tokens"
)

CONTENT_WORDS = with_ctes(POSTS, WORD_MAP, token_rows("dp"), CONTENT_ROWS) + _per_post(
    "cw", "lemma", "TRUE", "words"
)

CANDIDATE_WORD_POS = (
    with_ctes(POSTS, WORD_MAP, token_rows("dp"))
    + " SELECT DISTINCT m.word, m.penn_tag, m.cls AS pos_class"
    " FROM tok t JOIN cmap m ON m.word = t.token"
)

LEMMATIZED_CANDIDATES = (
    with_ctes(POSTS, WORD_MAP, token_rows("dp"), CONTENT_ROWS)
    + " SELECT post_id, CAST(row_number() OVER (PARTITION BY post_id ORDER BY pos) - 1 AS INTEGER)"
    " AS position, token AS word, cls AS pos_class, lemma FROM cw"
)

TAGGED_POSTS = (
    with_ctes(POSTS)
    + f" SELECT post_id, user_id, {tags_expr('text')} AS tags FROM cp"
    f" WHERE len({tags_expr('text')}) > 0"
)

_CLEAN_WORDS = with_ctes(
    POSTS, WORD_MAP, token_rows("cp", "post_id, user_id"), CONTENT_ROWS
) + """,
pw AS (SELECT post_id, list(lemma ORDER BY pos) AS words FROM cw GROUP BY post_id)"""

POST_TERMS = (
    _CLEAN_WORDS
    + f" SELECT c.post_id, c.user_id, list_concat({tags_expr('c.text')},"
    " coalesce(pw.words, []::VARCHAR[])) AS terms FROM cp c LEFT JOIN pw ON pw.post_id = c.post_id"
)

TAGGED_POSTS_WITH_WORDS = (
    _CLEAN_WORDS
    + f" SELECT c.post_id, c.user_id, {tags_expr('c.text')} AS tags, pw.words"
    f" FROM cp c JOIN pw ON pw.post_id = c.post_id WHERE len({tags_expr('c.text')}) > 0"
)
