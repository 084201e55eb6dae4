, report AS (
  SELECT a.artist_name, COUNT(*) AS report_plays
  FROM fact f JOIN dart a USING (artist_id)
  WHERE f.level = 'paid' AND f.songplay_id IS NOT NULL AND a.artist_name IS NOT NULL GROUP BY 1
), records AS (
  SELECT row_number() OVER () AS record, * FROM se
  WHERE page = 'NextSong' AND userId IS NOT NULL AND sessionId IS NOT NULL AND ts IS NOT NULL
), named AS (
  SELECT DISTINCT r.record, r.userId, r.level, a.artist_name
  FROM records r JOIN ss ON r.artist = ss.artist_name AND r.song = ss.title JOIN dart a ON a.artist_id = ss.artist_id
  WHERE a.artist_name IS NOT NULL
), per_listener AS (
  SELECT artist_name, level, userId, COUNT(*) AS plays FROM named GROUP BY ALL
), per_name AS (
  SELECT artist_name, level, SUM(plays) AS plays, COUNT(*) AS listeners, MAX(plays) AS top_listener_plays
  FROM per_listener GROUP BY ALL
)
SELECT p.artist_name, r.report_plays, CAST(p.plays AS BIGINT) AS plays, p.listeners, p.top_listener_plays,
       p.plays / (SELECT SUM(plays) FROM per_name WHERE level = 'paid') AS paid_share,
       COALESCE(f.plays, 0) / (SELECT SUM(plays) FROM per_name WHERE level = 'free') AS free_share
FROM per_name p JOIN report r USING (artist_name)
LEFT JOIN per_name f ON f.artist_name = p.artist_name AND f.level = 'free'
WHERE p.level = 'paid'
