"""Reference SQL (DuckDB dialect) stating what the change-feed jobs return."""

from tributary.plans.pages.sql import TITLE_PERIODS_SQL

FIRST_1000_MESSAGES_SQL = """
SELECT seq, data AS value
FROM change_feed
WHERE event = 'message' AND data IS NOT NULL AND data <> ''
ORDER BY seq
LIMIT 1000
"""

EDITED_PAGES_SQL = f"""
WITH edits AS (
  SELECT seq, data ->> '$.title' AS title, to_timestamp(CAST(data ->> '$.timestamp' AS BIGINT)) AS edited_at
  FROM (SELECT seq, CASE WHEN json_valid(data) THEN data END AS data FROM change_feed WHERE event = 'message') t
  WHERE json_type(data) = 'OBJECT' AND data ->> '$.type' = 'edit' AND json_type(data, '$.title') = 'VARCHAR'
    AND json_type(data, '$.timestamp') IN ('UBIGINT', 'BIGINT')
), candidates AS (
  SELECT seq, e.title, edited_at, page_id, valid_from, valid_to,
         row_number() OVER (PARTITION BY seq ORDER BY valid_from DESC NULLS LAST, page_id DESC, period DESC) AS place
  FROM edits e LEFT JOIN ({TITLE_PERIODS_SQL}) p ON e.title = p.title AND valid_from <= edited_at
)
SELECT seq, title, edited_at, page_id, valid_from AS page_since,
       CASE WHEN page_id IS NOT NULL THEN valid_to IS NULL OR valid_to > edited_at END AS still_there
FROM candidates WHERE place = 1
"""

REFERENCE_SQL = {"publish_events": FIRST_1000_MESSAGES_SQL, "feed_edit_pages": EDITED_PAGES_SQL}
