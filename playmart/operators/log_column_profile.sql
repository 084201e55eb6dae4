, casted AS (
  SELECT CAST(artist AS VARCHAR) AS artist, CAST(auth AS VARCHAR) AS auth, CAST(firstName AS VARCHAR) AS firstName,
         CAST(gender AS VARCHAR) AS gender, CAST(itemInSession AS VARCHAR) AS itemInSession,
         CAST(lastName AS VARCHAR) AS lastName, CAST(length AS VARCHAR) AS length, CAST(level AS VARCHAR) AS level,
         CAST(location AS VARCHAR) AS location, CAST(method AS VARCHAR) AS method, CAST(page AS VARCHAR) AS page,
         CAST(registration AS VARCHAR) AS registration, CAST(sessionId AS VARCHAR) AS sessionId,
         CAST(song AS VARCHAR) AS song, CAST(status AS VARCHAR) AS status, CAST(ts AS VARCHAR) AS ts,
         CAST(userAgent AS VARCHAR) AS userAgent, CAST(userId AS VARCHAR) AS userId,
         CAST(source_file AS VARCHAR) AS source_file
  FROM listen_events
), long AS (
  SELECT * FROM casted UNPIVOT INCLUDE NULLS (value FOR column_name IN (artist, auth, firstName, gender,
    itemInSession, lastName, length, level, location, method, page, registration, sessionId, song, status, ts,
    userAgent, userId, source_file))
)
SELECT column_name, COUNT(value) AS non_null, COUNT(*) - COUNT(value) AS nulls,
       CASE WHEN column_name IN ('artist', 'auth', 'firstName', 'gender', 'lastName', 'level', 'location', 'method',
                                 'page', 'song', 'userAgent', 'userId', 'source_file')
            THEN COUNT(*) FILTER (WHERE value = '') END AS empty_text,
       COUNT(DISTINCT value) AS distinct_values
FROM long GROUP BY 1
