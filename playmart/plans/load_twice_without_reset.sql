SELECT source,
       CASE WHEN source = 'fct_songplays'
            THEN (SELECT 5 * COUNT(*) FILTER (WHERE song_id IS NOT NULL) + 3 * COUNT(*) FILTER (WHERE song_id IS NULL) FROM fact)
            ELSE 2 * count END AS count
FROM counts WHERE count > 0
