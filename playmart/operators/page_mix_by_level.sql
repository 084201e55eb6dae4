SELECT page, level, auth, COUNT(*) AS records, COUNT(DISTINCT userId) AS users,
       COUNT(*) FILTER (WHERE status = 404) AS errors
FROM se GROUP BY 1, 2, 3
