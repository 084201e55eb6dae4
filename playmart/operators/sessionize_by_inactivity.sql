, gaps AS (
  SELECT userId, ts, sessionId, page,
         CASE WHEN lag(ts) OVER (PARTITION BY userId ORDER BY ts) IS NULL
                OR ts - lag(ts) OVER (PARTITION BY userId ORDER BY ts) > 1800000 THEN 1 ELSE 0 END AS is_start
  FROM se WHERE userId IS NOT NULL
), numbered AS (
  SELECT *, SUM(is_start) OVER (PARTITION BY userId ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sess
  FROM gaps
)
SELECT userId AS user_id, MIN(ts) AS session_start_ts, MAX(ts) AS session_end_ts, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays, COUNT(DISTINCT sessionId) AS log_sessions
FROM numbered GROUP BY userId, sess
