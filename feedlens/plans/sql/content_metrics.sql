-- Per day 2026-03-23 to 2026-03-29: posts, views, likes, DAU, rounded views per post,
-- reach from that rounded average, and CTR.
WITH counted AS (
  SELECT user_id, post_id, lower(trim(action)) AS action, CAST(timezone('UTC', ts) AS DATE) AS day
  FROM (SELECT DISTINCT * FROM feed_actions)
  WHERE lower(trim(action)) IN ('view', 'like')
), daily AS (
  SELECT day, count(DISTINCT post_id) AS posts, count_if(action = 'view') AS views,
         count_if(action = 'like') AS likes, count(DISTINCT user_id) AS dau
  FROM counted WHERE day BETWEEN DATE '2026-03-23' AND DATE '2026-03-29'
  GROUP BY day
), with_avg AS (
  SELECT *, CAST(round_even(views::DOUBLE / nullif(posts, 0), 0) AS BIGINT) AS avg_views FROM daily
)
SELECT day, CAST(posts AS BIGINT) AS posts, CAST(views AS BIGINT) AS views, CAST(likes AS BIGINT) AS likes,
       CAST(dau AS BIGINT) AS dau, avg_views,
       round_even(100.0::DOUBLE * avg_views / nullif(dau, 0) * 100, 0) / 100 AS reach,
       round_even(100.0::DOUBLE * likes / nullif(views, 0) * 100, 0) / 100 AS ctr
FROM with_avg
