, played AS (
  SELECT DISTINCT session_id, artist_id FROM fact WHERE session_id IS NOT NULL AND artist_id IS NOT NULL
), sizes AS (
  SELECT artist_id, COUNT(*) AS n FROM played GROUP BY 1
), pairs AS (
  SELECT a.artist_id, b.artist_id AS related_artist_id, COUNT(*) AS shared_sessions
  FROM played a JOIN played b ON a.session_id = b.session_id AND a.artist_id <> b.artist_id GROUP BY 1, 2
), scored AS (
  SELECT p.*, shared_sessions / (x.n + y.n - shared_sessions) AS similarity
  FROM pairs p JOIN sizes x ON p.artist_id = x.artist_id JOIN sizes y ON p.related_artist_id = y.artist_id
), ranked AS (
  SELECT artist_id, CAST(row_number() OVER (
           PARTITION BY artist_id ORDER BY similarity DESC, shared_sessions DESC, related_artist_id
         ) AS INTEGER) AS rank, related_artist_id, similarity, shared_sessions
  FROM scored
)
SELECT * FROM ranked WHERE rank <= 10
