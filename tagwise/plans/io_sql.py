"""Result SQL (DuckDB): what the loading, round-trip and export jobs return."""

from tagwise.plans.catalog_sql import USER_VIDEO_ITEMS
from tagwise.plans.profile_sql import USER_KEYWORDS
from tagwise.plans.sql_common import POSTS, with_ctes

CLEAN_POSTS = with_ctes(POSTS) + " SELECT post_id, user_id, ts, lang, text FROM cp"

FIRST_POSTS = with_ctes(POSTS) + " SELECT post_id, user_id, text FROM cp ORDER BY post_id LIMIT 20"

ALL_POSTS = "SELECT post_id, user_id, ts, lang, text FROM posts"

LABELED_LEXICON = """
SELECT topic_num, 'Topic' || CAST(topic_num AS VARCHAR) AS topic_label, word, frequency
FROM published_lexicon"""

LEXICON_ROWS = "SELECT topic_num, word, frequency FROM published_lexicon"

WIDE_TOPIC_MATRIX = "SELECT pos AS rank, " + ", ".join(
    f"topic{k} AS Topic{k}" for k in range(30)
) + " FROM topic_board"

KEYWORD_LINES = f"""
SELECT user_id, tag_rank, user_id || chr(9) || tag AS line FROM ({USER_KEYWORDS})"""

TITLE_LINES = f"""
SELECT user_id, item_rank, user_id || chr(9) || regexp_replace(title, '[\\r\\n]', ' ', 'g') AS line
FROM ({USER_VIDEO_ITEMS})"""

QUARANTINED_POSTS = (
    "SELECT DISTINCT post_id, 'null user_id' AS reason FROM posts WHERE user_id IS NULL"
)

PAGE_REJECTS = """
WITH pj AS (SELECT page_id, body, json_valid(body) AS ok FROM timeline_pages),
pv AS (SELECT page_id, ok, CASE WHEN ok THEN body END::JSON AS j FROM pj)
SELECT page_id,
       CASE WHEN NOT ok OR json_type(j) <> 'OBJECT' THEN 'invalid json'
            WHEN json_extract(j, '$.errors') IS NOT NULL AND json_extract(j, '$.data') IS NULL
              THEN 'error response'
            ELSE 'no data' END AS reason
FROM pv
WHERE NOT ok OR json_type(j) <> 'OBJECT' OR coalesce(json_type(j, '$.data'), '') <> 'ARRAY'"""

STATUS_REJECTS = """
WITH js AS (SELECT line_id, json_valid(value) AS ok, CASE WHEN json_valid(value) THEN value END::JSON AS j
            FROM status_stream),
cls AS (
  SELECT line_id,
         CASE WHEN NOT ok OR json_type(j) <> 'OBJECT' THEN 'invalid json'
              WHEN json_extract(j, '$.delete') IS NOT NULL THEN 'delete notice'
              WHEN json_extract(j, '$.limit') IS NOT NULL THEN 'limit notice'
              WHEN coalesce(json_type(j, '$.text'), 'NULL') = 'NULL' THEN 'no text'
         END AS reason
  FROM js)
SELECT line_id, reason FROM cls WHERE reason IS NOT NULL"""
