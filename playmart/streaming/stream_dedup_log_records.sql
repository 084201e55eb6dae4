SELECT artist, auth, firstName, gender, CAST(itemInSession AS INTEGER) AS itemInSession, lastName,
       CAST(regexp_extract(CAST(length AS VARCHAR), '^-?[0-9]+(\.[0-9]{1,5})?', 0) AS DECIMAL(10,5)) AS length,
       level, location, method, page, CAST(registration AS BIGINT) AS registration,
       CAST(sessionId AS INTEGER) AS sessionId, song, CAST(status AS INTEGER) AS status, ts, userAgent,
       CAST(NULLIF(userId, '') AS INTEGER) AS userId
FROM (SELECT DISTINCT artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method,
                      page, registration, sessionId, song, status, ts, userAgent, userId
      FROM listen_events)
