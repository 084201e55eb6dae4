, per_file AS (
  SELECT source_file, COUNT(*) AS staged_rows, COUNT(*) FILTER (WHERE page = 'NextSong') AS plays
  FROM listen_events GROUP BY 1
), fact_by_file AS (
  SELECT l.source_file, COUNT(*) AS fact_rows
  FROM listen_events l LEFT JOIN ss ON l.artist = ss.artist_name AND l.song = ss.title
  WHERE l.page = 'NextSong' GROUP BY 1
)
SELECT p.source_file, p.staged_rows, p.plays, COALESCE(f.fact_rows, 0) AS fact_rows
FROM per_file p LEFT JOIN fact_by_file f ON p.source_file = f.source_file
