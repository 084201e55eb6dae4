SELECT level, gender, COUNT(DISTINCT userId) AS users, COUNT(*) FILTER (WHERE page = 'NextSong') AS plays,
       CAST(COUNT(*) FILTER (WHERE page = 'NextSong') AS DOUBLE) / COUNT(DISTINCT userId) AS plays_per_user
FROM se WHERE userId IS NOT NULL GROUP BY 1, 2
