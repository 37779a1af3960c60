-- Daily views, likes and messages, each per active user of its own service, for days of
-- 2026-03-23 to 2026-03-29 present in both logs.
WITH f AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(DISTINCT user_id) AS dau,
         count_if(lower(trim(action)) = 'view') AS views, count_if(lower(trim(action)) = 'like') AS likes
  FROM (SELECT DISTINCT * FROM feed_actions)
  WHERE lower(trim(action)) IN ('view', 'like') GROUP BY 1
), m AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS messages, count(DISTINCT user_id) AS senders
  FROM (SELECT DISTINCT * FROM message_actions) GROUP BY 1
)
SELECT f.day, CAST(views AS BIGINT) AS views, CAST(likes AS BIGINT) AS likes, CAST(messages AS BIGINT) AS messages,
       round_even(views::DOUBLE / dau * 100, 0) / 100 AS views_per_user,
       round_even(likes::DOUBLE / dau * 100, 0) / 100 AS likes_per_user,
       round_even(messages::DOUBLE / senders * 100, 0) / 100 AS messages_per_user
FROM f JOIN m ON f.day = m.day
WHERE f.day BETWEEN DATE '2026-03-23' AND DATE '2026-03-29'
