"""Result SQL (DuckDB): what the status-stream jobs return, run as batch queries
over the whole ``status_stream`` table."""

from tagwise.plans.sql_common import POSTS, tags_expr, tokens_expr, with_ctes

# Lines that are JSON objects with a string top-level text.
STATUSES = """
js AS (SELECT line_id, arrived_at, CASE WHEN json_valid(value) THEN value END::JSON AS j
       FROM status_stream),
st AS (SELECT line_id, arrived_at, TRY_CAST(j->>'id' AS BIGINT) AS status_id,
              strptime(j->>'created_at', '%a %b %d %H:%M:%S %z %Y') AS created_at,
              j->'user'->>'id_str' AS user_id, j->'user'->>'screen_name' AS screen_name,
              j->>'lang' AS lang, j->>'text' AS text
       FROM js WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.text') = 'VARCHAR'
         AND json_extract(j, '$.delete') IS NULL AND json_extract(j, '$.limit') IS NULL)"""


def keys_expr(text: str) -> str:
    """Hashtag keys of a status text, '#' kept."""
    raw = f"regexp_extract_all(coalesce({text}, ''), '#[\\p{{L}}\\p{{N}}_]+')"
    cleaned = f"regexp_replace(lower(array_to_string({raw}, ' ')), '[^#_a-z]', ' ', 'g')"
    return f"list_filter(string_split({cleaned}, ' '), lambda p: regexp_full_match(p, '#[a-z_]+'))"


def words_expr(text: str) -> str:
    return f"list_filter({tokens_expr(text)}, lambda w: length(w) >= 5)"


PARSED_STATUSES = (
    with_ctes(STATUSES)
    + " SELECT line_id, arrived_at, status_id, created_at, user_id, screen_name, lang, text FROM st"
)

STATUS_ARCHIVE = (
    with_ctes(STATUSES)
    + " SELECT line_id, arrived_at, status_id, created_at, user_id, lang, text FROM st"
)

STATUS_KEYS = with_ctes(STATUSES) + f" SELECT line_id, {keys_expr('text')} AS keys FROM st"

TRACKED_STATUSES = with_ctes(STATUSES) + f"""
SELECT line_id, status_id, text FROM st
WHERE lang = 'en' AND (len(list_intersect({tokens_expr('text')}, ['spark', 'bigdata', 'ai', 'movie'])) > 0
                       OR len({tags_expr('text')}) > 0)"""

_KW = f""",
kw AS (SELECT line_id, date_trunc('minute', arrived_at) AS window_start,
              {keys_expr('text')} AS keys, {words_expr('text')} AS words FROM st),
ko AS (SELECT line_id, window_start, words, unnest(keys) AS tag,
              CAST(unnest(range(len(keys))) AS INTEGER) AS key_pos FROM kw)"""

STATUS_TAG_WORDS = with_ctes(STATUSES) + _KW + " SELECT line_id, key_pos, tag, words FROM ko"

WINDOW_TAG_WORD_COUNTS = with_ctes(STATUSES) + _KW + """,
kc AS (SELECT line_id, window_start, tag, count(*) AS kc FROM ko GROUP BY ALL),
wo AS (SELECT line_id, unnest(words) AS word FROM kw),
wc AS (SELECT line_id, word, count(*) AS wc FROM wo GROUP BY ALL)
SELECT kc.window_start, kc.tag, wc.word, CAST(sum(kc.kc * wc.wc) AS BIGINT) AS n
FROM kc JOIN wc ON wc.line_id = kc.line_id GROUP BY ALL"""

WINDOW_PIECES = with_ctes(STATUSES) + """
SELECT window_start, piece, CAST(count(*) AS BIGINT) AS n FROM (
  SELECT date_trunc('minute', arrived_at) AS window_start, unnest(string_split(text, ' ')) AS piece
  FROM st) GROUP BY ALL"""

TOP_WINDOW_TAGS = with_ctes(STATUSES) + _KW + """,
ks AS (SELECT window_start, tag, CAST(count(DISTINCT line_id) AS BIGINT) AS statuses FROM ko GROUP BY ALL)
SELECT window_start, tag_rank, tag, statuses FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY statuses DESC, tag) AS INTEGER)
            AS tag_rank FROM ks) WHERE tag_rank <= 10"""

TAG_VIEW = with_ctes(STATUSES) + f""",
kv AS (SELECT line_id, date_trunc('minute', arrived_at) AS window_start,
              unnest({tags_expr('text')}) AS tag, {words_expr('text')} AS words FROM st),
kc AS (SELECT line_id, window_start, '#' || tag AS tag, words, count(*) AS times FROM kv GROUP BY ALL),
wn AS (SELECT window_start, tag, word, sum(times) AS n
       FROM (SELECT window_start, tag, times, unnest(words) AS word FROM kc) GROUP BY ALL),
tw AS (SELECT window_start, tag, list(word ORDER BY n DESC, word) AS words FROM wn GROUP BY ALL)
SELECT kc.window_start, kc.tag, CAST(count(*) AS BIGINT) AS statuses, coalesce(any_value(tw.words)[1:5], []) AS top_words
FROM kc LEFT JOIN tw ON tw.window_start = kc.window_start AND tw.tag = kc.tag GROUP BY ALL"""

MERGED_CORPUS = with_ctes(POSTS, STATUSES) + """,
named AS (SELECT CAST(j->>'$.delete.status.id' AS BIGINT) AS post_id FROM js
          WHERE json_type(j, '$.delete.status.id') IN ('UBIGINT', 'BIGINT')),
streamed AS (
  SELECT CAST(j->>'id' AS BIGINT) AS post_id, j->>'$.user.id_str' AS user_id,
         try_strptime(j->>'created_at', '%a %b %d %H:%M:%S %z %Y') AS ts, j->>'lang' AS lang,
         CASE WHEN json_type(j, '$.extended.full_text') = 'VARCHAR' THEN j->>'$.extended.full_text'
              ELSE j->>'text' END AS text
  FROM js WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.text') = 'VARCHAR'
    AND json_type(j, '$.id') IN ('UBIGINT', 'BIGINT') AND json_type(j, '$.user.id_str') = 'VARCHAR'
  QUALIFY row_number() OVER (PARTITION BY j->>'id' ORDER BY line_id) = 1),
merged AS (SELECT * FROM cp UNION ALL SELECT * FROM streamed WHERE post_id NOT IN (SELECT post_id FROM cp))
SELECT * FROM merged WHERE post_id NOT IN (SELECT post_id FROM named)"""
