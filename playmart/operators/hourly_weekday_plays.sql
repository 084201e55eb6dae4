SELECT t.weekday, t.hour, f.level, COUNT(f.songplay_id) AS plays, COUNT(DISTINCT f.user_id) AS users
FROM fact f JOIN dtime t ON f.start_time = t.start_time GROUP BY 1, 2, 3
