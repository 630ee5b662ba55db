"""Result SQL (DuckDB): what the catalog and account jobs return."""

from tagwise.plans.lexicon_sql import BOARD
from tagwise.plans.profile_sql import PROFILE_CTES, profile_ctes
from tagwise.plans.sql_common import POSTS, tokens_expr, with_ctes

# Title tokens of every video and best-first ranking of matches.
_VIDEO_TOKENS = f"""
vt AS (SELECT video_id, views, unnest(list_distinct({tokens_expr('title')})) AS token
       FROM videos WHERE title IS NOT NULL)"""


def _hits(keys: str, key: str) -> str:
    """CTE ``hits``: best five videos per ``key`` of the table ``keys``
    (columns key, token, n_tokens)."""
    return f"""
mt AS (SELECT k.{key}, vt.video_id, vt.views FROM {keys} k JOIN vt ON vt.token = k.token
       GROUP BY k.{key}, vt.video_id, vt.views, k.n_tokens HAVING count(*) = k.n_tokens),
hrk AS (SELECT {key}, video_id, CAST(row_number() OVER (PARTITION BY {key}
              ORDER BY views DESC NULLS LAST, video_id) AS INTEGER) AS hit_rank FROM mt),
hits AS (SELECT r.{key}, r.hit_rank, r.video_id, v.title FROM hrk r
         JOIN videos v ON v.video_id = r.video_id WHERE r.hit_rank <= 5)"""


_BOARD_KEYS = f"""
bk0 AS (SELECT DISTINCT tag AS keyword FROM board),
bk1 AS (SELECT keyword, list_distinct({tokens_expr('keyword')}) AS toks FROM bk0),
bk AS (SELECT keyword, len(toks) AS n_tokens, unnest(toks) AS token FROM bk1 WHERE len(toks) > 0)"""

BOARD_KEYWORD_HITS = (
    with_ctes(BOARD, _VIDEO_TOKENS, _BOARD_KEYS, _hits("bk", "keyword"))
    + " SELECT keyword, hit_rank, video_id, title FROM hits"
)

USER_VIDEO_ITEMS = PROFILE_CTES + "," + ",".join(
    [_VIDEO_TOKENS, _BOARD_KEYS, _hits("bk", "keyword")]
) + """
SELECT k.user_id,
       CAST(row_number() OVER (PARTITION BY k.user_id ORDER BY k.tag_rank, h.hit_rank) AS INTEGER)
         AS item_rank,
       k.tag_rank, h.keyword, h.hit_rank, h.video_id, h.title
FROM kw k JOIN hits h ON h.keyword = k.tag"""

NAME_SEARCH_HITS = with_ctes(
    _VIDEO_TOKENS,
    """
rq AS (SELECT request_id,
              list_sort(list_distinct(regexp_extract_all(lower(coalesce(username, '')), '[a-z_]+')))
                AS toks FROM requests),
qk AS (SELECT DISTINCT array_to_string(toks, ' ') AS query, toks FROM rq WHERE len(toks) > 0),
qt AS (SELECT query, len(toks) AS n_tokens, unnest(toks) AS token FROM qk)""",
    _hits("qt", "query"),
) + """
SELECT r.request_id, h.hit_rank, h.video_id, h.title
FROM rq r JOIN hits h ON h.query = array_to_string(r.toks, ' ')"""

# Requests resolved to accounts: trimmed of Unicode white space, one leading
# '@' removed, compared without case.
RESOLVED = r"""
rn AS (SELECT request_id,
              lower(regexp_replace(regexp_replace(username,
                '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g'), '^@', '')) AS k
       FROM requests),
ra AS (SELECT DISTINCT a.user_id, a.username FROM rn JOIN accounts a ON lower(a.username) = rn.k
       WHERE rn.k <> '')"""

REQUESTED_ACCOUNT_POSTS = (
    with_ctes(POSTS, RESOLVED)
    + " SELECT ra.user_id, ra.username, cp.post_id, cp.ts, cp.text FROM ra"
    " JOIN cp ON cp.user_id = ra.user_id"
)

LATEST_REQUESTED_POSTS = with_ctes(POSTS, RESOLVED) + """
SELECT user_id, recency_rank, post_id, ts, text FROM (
  SELECT cp.user_id, CAST(row_number() OVER (PARTITION BY cp.user_id
           ORDER BY cp.ts DESC NULLS LAST, cp.post_id DESC) AS INTEGER) AS recency_rank,
         cp.post_id, cp.ts, cp.text
  FROM cp WHERE cp.user_id IN (SELECT user_id FROM ra)
) WHERE recency_rank <= 10"""


# Items with a string text of stored timeline pages whose body is a JSON
# object with a 'data' array.
TIMELINE = """
pj AS (SELECT page_id, user_id, CASE WHEN json_valid(body) THEN body END::JSON AS j
       FROM timeline_pages),
pv AS (SELECT page_id, user_id, CAST(json_extract(j, '$.data') AS JSON[]) AS items FROM pj
       WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.data') = 'ARRAY'),
pi AS (SELECT page_id, user_id, unnest(items) AS item,
              CAST(unnest(range(len(items))) AS INTEGER) AS item_pos FROM pv),
titems AS (SELECT page_id, user_id, item_pos, json_extract_string(item, '$.id') AS item_id,
                  json_extract_string(item, '$.text') AS text FROM pi
           WHERE json_type(item, '$.text') = 'VARCHAR')"""

TIMELINE_ITEMS = with_ctes(TIMELINE) + " SELECT page_id, user_id, item_pos, item_id, text FROM titems"

_REQUEST_HISTORY = """
rr AS (SELECT rn.request_id, a.user_id FROM rn JOIN accounts a ON lower(a.username) = rn.k
       WHERE rn.k <> ''),
hist AS (SELECT DISTINCT t.item_id AS post_id, t.user_id, t.text FROM titems t
         WHERE t.user_id IN (SELECT user_id FROM ra))"""

REQUEST_ITEMS = profile_ctes("hist", TIMELINE, RESOLVED, _REQUEST_HISTORY) + "," + ",".join(
    [_VIDEO_TOKENS, _BOARD_KEYS, _hits("bk", "keyword")]
) + """,
items AS (
  SELECT k.user_id,
         CAST(row_number() OVER (PARTITION BY k.user_id ORDER BY k.tag_rank, h.hit_rank) AS INTEGER)
           AS item_rank,
         k.tag_rank, h.keyword, h.hit_rank, h.video_id, h.title
  FROM kw k JOIN hits h ON h.keyword = k.tag)
SELECT rr.request_id, i.user_id, i.item_rank, i.tag_rank, i.keyword, i.hit_rank, i.video_id, i.title
FROM rr JOIN items i ON i.user_id = rr.user_id"""

UNRESOLVED_REQUESTS = with_ctes(RESOLVED) + """
SELECT r.request_id, r.username,
       CASE WHEN rn.k IS NULL OR rn.k = '' THEN 'empty name' ELSE 'unknown account' END AS reason
FROM requests r JOIN rn ON rn.request_id = r.request_id
WHERE rn.k IS NULL OR rn.k = '' OR rn.k NOT IN (SELECT lower(username) FROM accounts)"""
