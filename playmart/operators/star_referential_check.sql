SELECT 'user_id' AS "check", COUNT(user_id) AS fact_rows,
       COUNT(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM dusers WHERE user_id IS NOT NULL)) AS orphan_rows,
       COUNT(*) FILTER (WHERE user_id IS NULL) AS null_rows FROM fact
UNION ALL
SELECT 'song_id', COUNT(song_id),
       COUNT(*) FILTER (WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM dsongs WHERE song_id IS NOT NULL)),
       COUNT(*) FILTER (WHERE song_id IS NULL) FROM fact
UNION ALL
SELECT 'artist_id', COUNT(artist_id),
       COUNT(*) FILTER (WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM dart WHERE artist_id IS NOT NULL)),
       COUNT(*) FILTER (WHERE artist_id IS NULL) FROM fact
UNION ALL
SELECT 'start_time', COUNT(start_time),
       COUNT(*) FILTER (WHERE start_time IS NOT NULL AND start_time NOT IN (SELECT start_time FROM dtime WHERE start_time IS NOT NULL)),
       COUNT(*) FILTER (WHERE start_time IS NULL) FROM fact
