, seq AS (
  SELECT userId, ts, level,
         lag(level) OVER (PARTITION BY userId ORDER BY ts, sessionId, itemInSession, level) AS prev
  FROM se WHERE userId IS NOT NULL
), conv AS (
  SELECT userId, MIN(ts) AS converted_ts FROM seq WHERE prev = 'free' AND level = 'paid' GROUP BY 1
)
SELECT c.userId AS user_id, c.converted_ts,
       (SELECT MIN(ts) FROM se x WHERE x.userId = c.userId) AS first_seen_ts,
       (SELECT COUNT(*) FROM se x WHERE x.userId = c.userId AND x.page = 'NextSong' AND x.level = 'free'
          AND x.ts < c.converted_ts) AS free_plays_before
FROM conv c
