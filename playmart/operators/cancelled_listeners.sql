, cancels AS (
  SELECT userId, MIN(ts) AS cancelled_ts FROM se
  WHERE userId IS NOT NULL AND page = 'Cancellation Confirmation' GROUP BY 1
)
SELECT c.userId AS user_id, c.cancelled_ts,
       (SELECT MIN(level) FROM se x WHERE x.userId = c.userId AND x.page = 'Cancellation Confirmation'
          AND x.ts = c.cancelled_ts) AS level_at_cancel,
       (SELECT COUNT(*) FROM se x WHERE x.userId = c.userId AND x.page = 'NextSong' AND x.ts < c.cancelled_ts)
         AS plays_before
FROM cancels c
