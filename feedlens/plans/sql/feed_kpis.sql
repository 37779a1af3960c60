-- Yesterday's (2026-03-29) feed audience, views, likes and CTR as one row.
WITH counted AS (
  SELECT user_id, lower(trim(action)) AS action, CAST(timezone('UTC', ts) AS DATE) AS day
  FROM (SELECT DISTINCT * FROM feed_actions)
  WHERE lower(trim(action)) IN ('view', 'like')
), totals AS (
  SELECT count(DISTINCT user_id) AS dau, count_if(action = 'view') AS views, count_if(action = 'like') AS likes
  FROM counted WHERE day = DATE '2026-03-29'
)
SELECT DATE '2026-03-29' AS day, CAST(dau AS BIGINT) AS dau, CAST(views AS BIGINT) AS views,
       CAST(likes AS BIGINT) AS likes,
       round_even(100.0::DOUBLE * likes / nullif(views, 0) * 100, 0) / 100 AS ctr
FROM totals
