SELECT CAST(isoyear(rt) AS INTEGER) AS iso_year, CAST(week(rt) AS INTEGER) AS week, COUNT(*) AS new_users
FROM (SELECT userId, make_timestamp(CAST(MIN(registration) // 1000 AS BIGINT) * 1000000) AS rt
      FROM se WHERE userId IS NOT NULL AND registration IS NOT NULL GROUP BY userId)
GROUP BY 1, 2
