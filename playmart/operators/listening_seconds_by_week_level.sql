SELECT CAST(isoyear(st) AS INTEGER) AS iso_year, CAST(week(st) AS INTEGER) AS week, level,
       CAST(SUM(length) AS DECIMAL(20,5)) AS seconds, COUNT(*) AS plays, COUNT(DISTINCT userId) AS users
FROM (SELECT *, make_timestamp(CAST(ts // 1000 AS BIGINT) * 1000000) AS st FROM se WHERE page = 'NextSong')
GROUP BY 1, 2, 3
