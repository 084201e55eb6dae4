SELECT artist_id,
       COUNT(DISTINCT (artist_location, artist_latitude, artist_longitude)) AS variants,
       COUNT(DISTINCT song_id) AS songs,
       list_sort(list(DISTINCT artist_location) FILTER (WHERE artist_location IS NOT NULL)) AS locations
FROM song_catalog GROUP BY 1
HAVING COUNT(DISTINCT (artist_location, artist_latitude, artist_longitude)) >= 2
