-- Per day 2026-03-23 to 2026-03-29: users of the feed only, the messenger only, both, and all.
WITH f AS (
  SELECT DISTINCT CAST(timezone('UTC', ts) AS DATE) AS day, user_id FROM feed_actions
  WHERE lower(trim(action)) IN ('view', 'like')
), m AS (
  SELECT DISTINCT CAST(timezone('UTC', ts) AS DATE) AS day, user_id FROM message_actions
), flags AS (
  SELECT coalesce(f.day, m.day) AS day, f.user_id IS NOT NULL AS in_f, m.user_id IS NOT NULL AS in_m
  FROM f FULL JOIN m ON f.day = m.day AND f.user_id = m.user_id
)
SELECT day,
       CAST(count_if(in_f AND NOT in_m) AS BIGINT) AS feed_only,
       CAST(count_if(in_m AND NOT in_f) AS BIGINT) AS message_only,
       CAST(count_if(in_f AND in_m) AS BIGINT) AS both,
       CAST(count(*) AS BIGINT) AS total
FROM flags
WHERE day BETWEEN DATE '2026-03-23' AND DATE '2026-03-29'
GROUP BY day
