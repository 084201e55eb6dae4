SELECT CAST(start_time AS DATE) AS play_date, songplay_id, start_time, user_id, level, song_id, artist_id,
       session_id, location, user_agent
FROM fact
