"""Reference SQL (DuckDB dialect) stating what the page reports return."""

TITLE_PERIODS_SQL = """
WITH log AS (
  SELECT DISTINCT page_id, change_id, title, changed_at, kind IS NOT DISTINCT FROM 'delete' AS deleted FROM page_changes
), compared AS (
  SELECT *, lag(title) OVER w AS old_title, lag(deleted) OVER w AS was_deleted
  FROM log WINDOW w AS (PARTITION BY page_id ORDER BY change_id)
), numbered AS (
  SELECT *, sum(CASE WHEN was_deleted IS NULL OR was_deleted <> deleted OR title IS DISTINCT FROM old_title THEN 1 ELSE 0 END)
            OVER (PARTITION BY page_id ORDER BY change_id) AS run
  FROM compared
), runs AS (
  SELECT page_id, run, bool_or(deleted) AS deleted, first(title ORDER BY change_id) AS title,
         first(changed_at ORDER BY change_id) AS valid_from, count(*) AS changes
  FROM numbered GROUP BY page_id, run
), followed AS (
  SELECT *, lead(valid_from) OVER w AS valid_to, lead(deleted) OVER w AS next_deleted
  FROM runs WINDOW w AS (PARTITION BY page_id ORDER BY run)
)
SELECT page_id, CAST(row_number() OVER (PARTITION BY page_id ORDER BY run) AS INTEGER) AS period, title, valid_from, valid_to,
       CASE WHEN next_deleted THEN 'delete' WHEN next_deleted IS NOT NULL THEN 'rename' END AS ended_by, changes
FROM followed WHERE NOT deleted
"""

TEXT_REVERTS_SQL = """
WITH revisions AS (
  SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY change_id) AS revision
  FROM (SELECT DISTINCT * FROM page_changes) t WHERE digest IS NOT NULL
), matched AS (
  SELECT *, lag(change_id) OVER w AS restored_change_id, revision - lag(revision) OVER w - 1 AS undone_changes
  FROM revisions WINDOW w AS (PARTITION BY page_id, digest ORDER BY change_id)
)
SELECT change_id, page_id, "user", changed_at, restored_change_id, undone_changes FROM matched WHERE undone_changes > 0
"""

PRESENT_PAGES_SQL = """
SELECT page_id, title, digest, "user", changed_at, change_id FROM page_changes
WHERE true QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY change_id DESC) = 1 AND kind IS DISTINCT FROM 'delete'
"""

REFERENCE_SQL = {"page_mirror": PRESENT_PAGES_SQL, "page_history": TITLE_PERIODS_SQL, "page_reverts": TEXT_REVERTS_SQL}
