, conversions AS (
WITH seq AS (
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
), span AS (
  SELECT MIN(ts) AS first_ts, MAX(ts) AS last_ts FROM se
), observed AS (
  SELECT c.user_id, k AS week_offset, c.converted_ts + k * 604800000 AS week_start
  FROM conversions c, span, range(-60, 61) r(k)
  WHERE c.converted_ts + k * 604800000 >= first_ts AND c.converted_ts + (k + 1) * 604800000 - 1 <= last_ts
), counted AS (
  SELECT o.user_id, o.week_offset, COUNT(se.ts) AS plays
  FROM observed o LEFT JOIN se ON se.userId = o.user_id AND se.page = 'NextSong'
   AND se.ts >= o.week_start AND se.ts < o.week_start + 604800000
  GROUP BY ALL
)
SELECT CAST(week_offset AS INTEGER) AS week_offset, COUNT(*) AS listeners, COUNT(*) FILTER (plays > 0) AS active_listeners,
       CAST(SUM(plays) AS BIGINT) AS plays, SUM(plays) / COUNT(*) AS plays_per_listener
FROM counted GROUP BY 1
