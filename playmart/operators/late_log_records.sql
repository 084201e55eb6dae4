, dated AS (
  SELECT source_file, CAST(regexp_extract(source_file, '([0-9]{4}-[0-9]{2}-[0-9]{2})-events\.json$', 1) AS DATE) AS file_date,
         CAST(make_timestamp(CAST(ts // 1000 AS BIGINT) * 1000000) AS DATE) AS event_date
  FROM listen_events
)
SELECT source_file, file_date, COUNT(*) AS records, COUNT(*) FILTER (WHERE file_date > event_date) AS late_records,
       CAST(COALESCE(MAX(date_diff('day', event_date, file_date)) FILTER (WHERE file_date > event_date), 0) AS INTEGER)
         AS max_days_late
FROM dated GROUP BY 1, 2
