, gone AS (
  SELECT DISTINCT userId FROM se WHERE page = 'Cancellation Confirmation' AND userId IS NOT NULL
), erased AS (
  SELECT 'staging_events' AS source, COUNT(*) AS n FROM se WHERE userId IN (FROM gone)
  UNION ALL SELECT 'fct_songplays', COUNT(*) FROM fact WHERE user_id IN (FROM gone)
  UNION ALL SELECT 'dim_users', COUNT(*) FROM dusers WHERE user_id IN (FROM gone)
)
SELECT source, count AS rows_before, COALESCE(n, 0) AS rows_erased FROM counts LEFT JOIN erased USING (source)
