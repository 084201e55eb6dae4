, playing AS (
  SELECT DISTINCT userId, sessionId, ts AS a, ts + CAST(floor(length * 1000) AS BIGINT) AS b
  FROM se WHERE page = 'NextSong' AND userId IS NOT NULL AND length > 0
), edges AS (
  SELECT userId, a AS t FROM playing UNION SELECT userId, b FROM playing
), moments AS (
  SELECT userId, t, lead(t) OVER (PARTITION BY userId ORDER BY t) AS until FROM edges
), counted AS (
  SELECT m.userId, m.t, m.until, COUNT(DISTINCT p.sessionId) AS sessions
  FROM moments m JOIN playing p ON p.userId = m.userId AND p.a <= m.t AND p.b > m.t GROUP BY ALL
)
SELECT userId AS user_id, MAX(sessions) AS max_sessions, CAST(SUM(until - t) AS BIGINT) AS shared_ms
FROM counted WHERE sessions > 1 GROUP BY 1
