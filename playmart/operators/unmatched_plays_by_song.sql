SELECT artist, song, COUNT(*) AS plays, COUNT(DISTINCT userId) AS users
FROM se
WHERE page = 'NextSong'
  AND NOT EXISTS (SELECT 1 FROM ss WHERE ss.artist_name = se.artist AND ss.title = se.song)
GROUP BY 1, 2
