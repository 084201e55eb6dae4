SELECT userId AS user_id, sessionId AS session_id, MIN(ts) AS first_ts, MAX(ts) AS last_ts, COUNT(*) AS records,
       COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
       COUNT(DISTINCT CASE WHEN page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
                           THEN artist || chr(1) || song END) AS distinct_songs,
       CAST(SUM(length) AS DECIMAL(20,5)) AS seconds, COUNT(DISTINCT level) AS levels
FROM se WHERE userId IS NOT NULL GROUP BY 1, 2
