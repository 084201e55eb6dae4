SELECT date_trunc('minute', make_timestamp(CAST(ts // 1000 AS BIGINT) * 1000000)) AS window_start, level,
       COUNT(*) AS plays, COUNT(DISTINCT userId) AS users
FROM se WHERE page = 'NextSong' GROUP BY 1, 2
