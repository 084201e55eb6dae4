SELECT sessionId, COUNT(DISTINCT CASE WHEN userId <> '' THEN userId END) AS users,
       COUNT(DISTINCT itemInSession) AS items, MAX(itemInSession) AS max_item,
       MAX(itemInSession) + 1 - COUNT(DISTINCT itemInSession) AS missing_items
FROM listen_events GROUP BY 1
HAVING COUNT(DISTINCT CASE WHEN userId <> '' THEN userId END) > 1
    OR MAX(itemInSession) + 1 - COUNT(DISTINCT itemInSession) > 0
