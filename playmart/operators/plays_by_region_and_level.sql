SELECT CASE WHEN strpos(location, ', ') > 0 THEN regexp_extract(location, '.*, (.*)$', 1) END AS region,
       level, COUNT(*) AS plays, COUNT(DISTINCT userId) AS users
FROM se WHERE page = 'NextSong' GROUP BY 1, 2
