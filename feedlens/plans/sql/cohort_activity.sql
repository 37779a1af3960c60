-- Daily active users by source of the cohort whose first feed day is 2026-03-09.
WITH days AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', ts) AS DATE) AS day, source FROM feed_actions
  WHERE lower(trim(action)) IN ('view', 'like')
), cohort AS (
  SELECT user_id FROM days GROUP BY user_id HAVING min(day) = DATE '2026-03-09'
)
SELECT day, source, CAST(count(DISTINCT user_id) AS BIGINT) AS dau
FROM days WHERE user_id IN (SELECT user_id FROM cohort)
GROUP BY ALL
