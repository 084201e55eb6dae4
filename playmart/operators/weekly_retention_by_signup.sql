, monday AS (
  SELECT *, CAST(date_trunc('week', make_timestamp(ts * 1000)) AS DATE) AS play_week FROM se WHERE userId IS NOT NULL
), signups AS (
  SELECT userId, CAST(date_trunc('week', make_timestamp(MIN(registration) * 1000)) AS DATE) AS signup_week
  FROM se WHERE userId IS NOT NULL GROUP BY 1 HAVING MIN(registration) IS NOT NULL
), sizes AS (
  SELECT signup_week, COUNT(*) AS signup_listeners FROM signups GROUP BY 1
)
SELECT signup_week, play_week, signup_listeners, COUNT(DISTINCT userId) AS active_listeners,
       COUNT(DISTINCT userId) FILTER (level = 'paid') AS paid_listeners,
       COUNT(DISTINCT userId) / signup_listeners AS retention
FROM monday JOIN signups USING (userId) JOIN sizes USING (signup_week)
WHERE page = 'NextSong' GROUP BY 1, 2, 3
