, seq AS (
  SELECT userId, ts, level,
         lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level) AS prev,
         row_number() OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level) AS rn
  FROM se WHERE userId IS NOT NULL
), runs AS (
  SELECT userId, level, ts AS valid_from_ts FROM seq WHERE rn = 1 OR prev <> level
)
SELECT userId AS user_id, level, valid_from_ts,
       lead(valid_from_ts) OVER (PARTITION BY userId ORDER BY valid_from_ts) AS valid_to_ts,
       lead(valid_from_ts) OVER (PARTITION BY userId ORDER BY valid_from_ts) IS NULL AS is_current
FROM runs
