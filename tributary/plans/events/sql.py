"""Reference SQL (DuckDB dialect) stating what the event reports return."""

SILENCES_SQL = """
WITH seen AS (
  SELECT DISTINCT user_id, ts FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL
), followed AS (
  SELECT user_id, ts, lead(ts) OVER (PARTITION BY user_id ORDER BY ts) AS next, (SELECT max(ts) FROM seen) AS latest FROM seen
)
SELECT user_id, ts AT TIME ZONE 'UTC' AS last_seen, (ts + INTERVAL 48 HOUR) AT TIME ZONE 'UTC' AS alert_at
FROM followed WHERE coalesce(next, latest) >= ts + INTERVAL 48 HOUR
"""

PURCHASES_AFTER_ERRORS_SQL = """
SELECT e.user_id, e.event_id AS error_id, e.ts AT TIME ZONE 'UTC' AS error_at,
       p.event_id AS purchase_id, p.ts AT TIME ZONE 'UTC' AS purchase_at, p.value
FROM events e JOIN events p ON e.user_id = p.user_id AND p.ts > e.ts AND p.ts <= e.ts + INTERVAL 60 MINUTE
WHERE e.event_type = 'error' AND p.event_type = 'purchase'
"""

REFERENCE_SQL = {}
