-- Feed users of 2026-03-23 to 2026-03-29 who sent no message in that period.
WITH f AS (
  SELECT DISTINCT user_id FROM feed_actions
  WHERE lower(trim(action)) IN ('view', 'like')
    AND CAST(timezone('UTC', ts) AS DATE) BETWEEN DATE '2026-03-23' AND DATE '2026-03-29'
), m AS (
  SELECT DISTINCT user_id FROM message_actions
  WHERE CAST(timezone('UTC', ts) AS DATE) BETWEEN DATE '2026-03-23' AND DATE '2026-03-29'
)
SELECT DATE '2026-03-23' AS start_date, DATE '2026-03-29' AS end_date,
       CAST((SELECT count(*) FROM f WHERE user_id NOT IN (SELECT user_id FROM m)) AS BIGINT) AS users
