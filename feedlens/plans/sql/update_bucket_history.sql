-- 15-minute metrics per os over the whole history; a log silent in a bucket counts as 0.
WITH rows AS (
  SELECT ts, os, user_id, lower(trim(action)) AS action FROM (SELECT DISTINCT * FROM feed_actions)
  WHERE lower(trim(action)) IN ('view', 'like')
  UNION ALL SELECT ts, os, user_id, 'message' FROM (SELECT DISTINCT * FROM message_actions)
), counts AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, ts) AS ts, os,
         count(DISTINCT user_id) FILTER (action <> 'message') AS dau_feed,
         count_if(action = 'view')::BIGINT AS views, count_if(action = 'like')::BIGINT AS likes,
         count(DISTINCT user_id) FILTER (action = 'message') AS dau_mess, count_if(action = 'message')::BIGINT AS messages
  FROM rows GROUP BY 1, 2
)
SELECT ts, os, dau_feed, views, likes, round_even(100.0::DOUBLE * likes / nullif(views, 0) * 100, 0) / 100 AS ctr, dau_mess, messages
FROM counts
