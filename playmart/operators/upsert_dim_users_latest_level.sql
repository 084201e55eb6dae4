, ordered AS (
  SELECT *, row_number() OVER (PARTITION BY userId ORDER BY ts DESC, sessionId DESC, itemInSession DESC, level DESC) AS rn
  FROM se WHERE userId IS NOT NULL
)
SELECT userId AS user_id, firstName AS first_name, lastName AS last_name, gender, level, ts AS updated_ts
FROM ordered WHERE rn = 1
