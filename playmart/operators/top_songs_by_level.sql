, plays AS (
  SELECT level, song_id, COUNT(*) AS plays FROM fact
  WHERE song_id IS NOT NULL AND songplay_id IS NOT NULL GROUP BY 1, 2
), ranked AS (
  SELECT level, CAST(row_number() OVER (PARTITION BY level ORDER BY plays DESC, song_id) AS INTEGER) AS rank,
         song_id, plays FROM plays
)
SELECT * FROM ranked WHERE rank <= 10
