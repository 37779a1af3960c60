-- Feed KPIs per 15-minute bucket of 2026-03-29 from midnight up to 18:00 UTC (excluded).
WITH counted AS (
  SELECT user_id, lower(trim(action)) AS action, timezone('UTC', ts) AS t
  FROM (SELECT DISTINCT * FROM feed_actions)
  WHERE lower(trim(action)) IN ('view', 'like')
), buckets AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, t) AS ts, count(DISTINCT user_id) AS dau,
         count_if(action = 'view') AS views, count_if(action = 'like') AS likes
  FROM counted
  WHERE t >= TIMESTAMP '2026-03-29 00:00:00' AND t < TIMESTAMP '2026-03-29 18:00:00'
  GROUP BY 1
)
SELECT ts, CAST(dau AS BIGINT) AS dau, CAST(views AS BIGINT) AS views, CAST(likes AS BIGINT) AS likes,
       round_even(100.0::DOUBLE * likes / nullif(views, 0) * 100, 0) / 100 AS ctr
FROM buckets
