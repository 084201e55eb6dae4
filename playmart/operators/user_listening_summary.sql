, ordered AS (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC, level DESC) AS rn
  FROM se WHERE userId IS NOT NULL
)
SELECT userId AS user_id, MIN(ts) AS first_ts, MAX(ts) AS last_ts, COUNT(DISTINCT sessionId) AS sessions,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
       COUNT(*) FILTER (WHERE page = 'NextSong' AND level = 'paid') AS paid_plays,
       COUNT(DISTINCT CASE WHEN page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
                           THEN artist || chr(1) || song END) AS distinct_songs,
       MAX(CASE WHEN rn = 1 THEN level END) AS last_level
FROM ordered GROUP BY 1
