SELECT song_id, COUNT(*) AS rows, COUNT(DISTINCT source_file) AS files, COUNT(DISTINCT duration) AS durations,
       COUNT(DISTINCT CAST(regexp_extract(CAST(duration AS VARCHAR), '^-?[0-9]+', 0) AS BIGINT)) AS whole_durations
FROM song_catalog GROUP BY 1 HAVING COUNT(*) >= 2
