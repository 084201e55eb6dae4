SELECT artist_name, list_sort(list(DISTINCT artist_id)) AS artist_ids, COUNT(DISTINCT song_id) AS songs
FROM song_catalog GROUP BY 1 HAVING COUNT(DISTINCT artist_id) >= 2
