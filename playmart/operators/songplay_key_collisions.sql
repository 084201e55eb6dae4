SELECT songplay_id, COUNT(DISTINCT (user_id, session_id, ts)) AS triples, COUNT(*) AS fact_rows
FROM fact WHERE songplay_id IS NOT NULL GROUP BY 1 HAVING COUNT(DISTINCT (user_id, session_id, ts)) >= 2
