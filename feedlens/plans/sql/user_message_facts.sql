-- Per user who sent or received a message on 2026-03-29: messages and distinct partners each way.
WITH m AS (
  SELECT user_id, receiver_id FROM (SELECT DISTINCT * FROM message_actions)
  WHERE CAST(timezone('UTC', ts) AS DATE) = DATE '2026-03-29'
), sent AS (
  SELECT user_id, count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent FROM m GROUP BY user_id
), received AS (
  SELECT receiver_id AS user_id, count(*) AS messages_received, count(DISTINCT user_id) AS users_received
  FROM m WHERE receiver_id IS NOT NULL GROUP BY receiver_id
)
SELECT coalesce(s.user_id, r.user_id) AS user_id,
       CAST(coalesce(messages_sent, 0) AS BIGINT) AS messages_sent, CAST(coalesce(users_sent, 0) AS BIGINT) AS users_sent,
       CAST(coalesce(messages_received, 0) AS BIGINT) AS messages_received,
       CAST(coalesce(users_received, 0) AS BIGINT) AS users_received
FROM sent s FULL JOIN received r ON s.user_id = r.user_id
