, seq AS (
  SELECT userId, ts, level,
         lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level) AS prev
  FROM se WHERE userId IS NOT NULL
)
SELECT userId AS user_id, ts AS changed_ts, prev AS from_level, level AS to_level
FROM seq WHERE prev IS NOT NULL AND prev <> level
