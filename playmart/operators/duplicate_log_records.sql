SELECT userId, sessionId, itemInSession, ts, page, COUNT(*) AS copies, COUNT(DISTINCT source_file) AS files
FROM listen_events
GROUP BY artist, auth, firstName, gender, itemInSession, lastName, length, level, location, method, page,
         registration, sessionId, song, status, ts, userAgent, userId
HAVING COUNT(*) >= 2
