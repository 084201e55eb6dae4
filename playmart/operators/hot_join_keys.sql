, per_key AS (
  SELECT artist, song, COUNT(*) AS plays, COUNT(DISTINCT userId) AS users FROM se WHERE page = 'NextSong'
  GROUP BY 1, 2
), matches AS (
  SELECT artist_name, title, COUNT(*) AS catalog_rows FROM ss GROUP BY 1, 2
)
SELECT p.artist, p.song, p.plays, p.users,
       CAST(p.plays AS DOUBLE) / (SELECT COUNT(*) FROM se WHERE page = 'NextSong') AS play_share,
       COALESCE(m.catalog_rows, 0) AS catalog_rows
FROM per_key p LEFT JOIN matches m ON p.artist = m.artist_name AND p.song = m.title
ORDER BY p.plays DESC, p.artist NULLS LAST, p.song NULLS LAST
LIMIT 50
