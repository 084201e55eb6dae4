SELECT CAST(isoyear(f.start_time) AS INTEGER) AS iso_year, t.week, f.level,
       COUNT(f.songplay_id) AS count_songplays, COUNT(DISTINCT f.user_id) AS count_users,
       CASE WHEN COUNT(DISTINCT f.user_id) > 0 THEN COUNT(f.songplay_id) // COUNT(DISTINCT f.user_id) END
         AS songplay_per_user
FROM fact f LEFT JOIN dtime t ON f.start_time = t.start_time
GROUP BY 1, 2, 3
ORDER BY iso_year DESC NULLS FIRST, week DESC NULLS FIRST, level
