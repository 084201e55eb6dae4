SELECT 'dim_users' AS dimension, CAST(user_id AS VARCHAR) AS key_value, COUNT(*) AS rows
FROM dusers WHERE user_id IS NOT NULL GROUP BY 2 HAVING COUNT(*) >= 2
UNION ALL
SELECT 'dim_songs', song_id, COUNT(*) FROM dsongs WHERE song_id IS NOT NULL GROUP BY 2 HAVING COUNT(*) >= 2
UNION ALL
SELECT 'dim_artists', artist_id, COUNT(*) FROM dart WHERE artist_id IS NOT NULL GROUP BY 2 HAVING COUNT(*) >= 2
