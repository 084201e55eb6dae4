-- Staged tables and the star schema over the source tables, in DuckDB SQL.
-- Every reference statement starts with these definitions.
se AS (
  SELECT artist, auth, firstName, gender, CAST(itemInSession AS INTEGER) AS itemInSession, lastName,
         CAST(regexp_extract(CAST(length AS VARCHAR), '^-?[0-9]+(\.[0-9]{1,5})?', 0) AS DECIMAL(10,5)) AS length,
         level, location, method, page, CAST(registration AS BIGINT) AS registration,
         CAST(sessionId AS INTEGER) AS sessionId, song, CAST(status AS INTEGER) AS status, ts, userAgent,
         CAST(NULLIF(userId, '') AS INTEGER) AS userId
  FROM listen_events
),
ss AS (
  SELECT CAST(num_songs AS INTEGER) AS num_songs, artist_id, artist_location,
         CAST(artist_latitude AS VARCHAR) AS artist_latitude,
         CAST(artist_longitude AS VARCHAR) AS artist_longitude,
         artist_name, song_id, title,
         CAST(regexp_extract(CAST(duration AS VARCHAR), '^-?[0-9]+', 0) AS DECIMAL(18,0)) AS duration,
         CAST(year AS SMALLINT) AS year
  FROM song_catalog
),
fact AS (
  SELECT md5(CAST(se.userId AS VARCHAR) || CAST(se.sessionId AS VARCHAR) || CAST(se.ts AS VARCHAR)) AS songplay_id,
         make_timestamp(CAST(se.ts // 1000 AS BIGINT) * 1000000) AS start_time,
         se.userId AS user_id, se.level, ss.song_id, ss.artist_id, se.sessionId AS session_id,
         se.location, se.userAgent AS user_agent, se.ts AS ts
  FROM se LEFT JOIN ss ON se.artist = ss.artist_name AND se.song = ss.title
  WHERE se.page = 'NextSong'
),
dusers AS (
  SELECT DISTINCT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level
  FROM se WHERE userId IS NOT NULL
),
dsongs AS (
  SELECT DISTINCT song_id, title, artist_id, CAST(year AS INTEGER) AS year, duration FROM ss
),
dart AS (
  SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM ss
),
dtime AS (
  SELECT start_time, CAST(hour(start_time) AS SMALLINT) AS hour, CAST(day(start_time) AS SMALLINT) AS day,
         CAST(week(start_time) AS SMALLINT) AS week, CAST(month(start_time) AS SMALLINT) AS month,
         CAST(year(start_time) AS SMALLINT) AS year, CAST(dayofweek(start_time) AS SMALLINT) AS weekday
  FROM (SELECT DISTINCT make_timestamp(CAST(ts // 1000 AS BIGINT) * 1000000) AS start_time FROM se)
),
counts AS (
  SELECT 'staging_events' AS source, COUNT(*) AS count FROM se
  UNION ALL SELECT 'staging_songs', COUNT(*) FROM ss
  UNION ALL SELECT 'fct_songplays', COUNT(*) FROM fact
  UNION ALL SELECT 'dim_users', COUNT(*) FROM dusers
  UNION ALL SELECT 'dim_songs', COUNT(*) FROM dsongs
  UNION ALL SELECT 'dim_artists', COUNT(*) FROM dart
  UNION ALL SELECT 'dim_time', COUNT(*) FROM dtime
)
