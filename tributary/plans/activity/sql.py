"""Reference SQL (DuckDB dialect) stating what the activity jobs on the readings table return."""

USER_LABEL_COUNTS_SQL = """
SELECT "Index" AS User_ID, gt, count(*) AS readings,
       epoch_ms(min(Arrival_Time)) AS first_time, epoch_ms(max(Arrival_Time)) AS last_time
FROM activity_readings
GROUP BY "Index", gt
"""

# Table order is the scan order of the single readings file.
LATE_READINGS_SQL = """
WITH ordered AS (
  SELECT row_number() OVER () AS position, "Index", gt, Arrival_Time FROM activity_readings
), with_prev AS (
  SELECT *, max(Arrival_Time) OVER (ORDER BY position ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
  FROM ordered
)
SELECT position, "Index", gt, Arrival_Time, prev_max - Arrival_Time AS lag_ms
FROM with_prev
WHERE prev_max - Arrival_Time > 10800000
"""

SESSIONS_SQL = """
WITH r AS (
  SELECT "Index" AS User_ID, Arrival_Time AS t, gt FROM activity_readings WHERE Arrival_Time IS NOT NULL
), g AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY User_ID ORDER BY t) <= 1800000 THEN 0 ELSE 1 END AS brk FROM r
), s AS (
  SELECT *, CAST(sum(brk) OVER (PARTITION BY User_ID ORDER BY t, brk DESC ROWS UNBOUNDED PRECEDING) AS INTEGER) AS session FROM g
), sess AS (
  SELECT User_ID, session, min(t) AS t0, max(t) AS t1, count(*) AS readings FROM s GROUP BY User_ID, session
), lab AS (
  SELECT User_ID, session, gt, row_number() OVER (PARTITION BY User_ID, session ORDER BY count(*) DESC, gt) AS rn
  FROM s WHERE gt IS NOT NULL GROUP BY User_ID, session, gt
)
SELECT sess.User_ID, sess.session, epoch_ms(t0) AS start_time, epoch_ms(t1) AS end_time, readings, lab.gt AS label
FROM sess LEFT JOIN lab ON sess.User_ID = lab.User_ID AND sess.session = lab.session AND lab.rn = 1
"""

REFERENCE_SQL = {
    "activity_user_counts": USER_LABEL_COUNTS_SQL,
    "activity_late_readings": LATE_READINGS_SQL,
    "activity_sessions": SESSIONS_SQL,
}
