, cat AS (
  SELECT artist_name, title, COUNT(*) AS catalog_rows, COUNT(DISTINCT song_id) AS song_ids
  FROM ss WHERE artist_name IS NOT NULL AND title IS NOT NULL GROUP BY 1, 2 HAVING COUNT(*) >= 2
), p AS (
  SELECT artist AS artist_name, song AS title, COUNT(*) AS plays FROM se WHERE page = 'NextSong' GROUP BY 1, 2
)
SELECT c.artist_name, c.title, c.catalog_rows, c.song_ids, p.plays, p.plays * c.catalog_rows AS fact_rows
FROM cat c JOIN p ON c.artist_name = p.artist_name AND c.title = p.title
