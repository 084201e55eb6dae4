SELECT CAST(make_timestamp(CAST(ts // 1000 AS BIGINT) * 1000000) AS DATE) AS day, level,
       COUNT(DISTINCT userId) AS active_users, COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
       COUNT(*) FILTER (WHERE userId IS NULL) AS logged_out_records
FROM se GROUP BY 1, 2
