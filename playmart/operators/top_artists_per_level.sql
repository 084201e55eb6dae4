, plays AS (
  SELECT f.level, a.artist_name, COUNT(f.songplay_id) AS count_plays
  FROM fact f JOIN dart a ON f.artist_id = a.artist_id
  WHERE a.artist_name IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT level, CAST(row_number() OVER (PARTITION BY level ORDER BY count_plays DESC, artist_name) AS INTEGER) AS rank,
         artist_name, count_plays FROM plays
)
SELECT * FROM ranked WHERE rank <= 10
