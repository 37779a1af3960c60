-- The daily summary of 2026-03-29: user facts summed by os, by gender and by age.
WITH f AS (
  SELECT user_id, count_if(lower(trim(action)) = 'view') AS views, count_if(lower(trim(action)) = 'like') AS likes,
         min(age) AS age, min(gender) AS gender, min(os) AS os
  FROM (SELECT DISTINCT * FROM feed_actions)
  WHERE lower(trim(action)) IN ('view', 'like') AND CAST(timezone('UTC', ts) AS DATE) = DATE '2026-03-29'
  GROUP BY user_id
), m AS (
  SELECT user_id, receiver_id FROM (SELECT DISTINCT * FROM message_actions)
  WHERE CAST(timezone('UTC', ts) AS DATE) = DATE '2026-03-29'
), sent AS (
  SELECT user_id, count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent FROM m GROUP BY user_id
), received AS (
  SELECT receiver_id AS user_id, count(*) AS messages_received, count(DISTINCT user_id) AS users_received
  FROM m WHERE receiver_id IS NOT NULL GROUP BY receiver_id
), users AS (
  SELECT user_id FROM f UNION SELECT user_id FROM sent UNION SELECT user_id FROM received
), profiles AS (
  SELECT user_id, age, gender, os FROM feed_actions UNION SELECT user_id, age, gender, os FROM message_actions
), fallback AS (
  SELECT user_id, age, gender, os FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY age ASC NULLS LAST, gender ASC NULLS LAST,
                                 os ASC NULLS LAST) AS r
    FROM profiles WHERE user_id IN (SELECT user_id FROM users))
  WHERE r = 1
), facts AS (
  SELECT u.user_id,
         CASE WHEN f.user_id IS NOT NULL THEN f.age ELSE b.age END AS age,
         CASE WHEN f.user_id IS NOT NULL THEN f.gender ELSE b.gender END AS gender,
         CASE WHEN f.user_id IS NOT NULL THEN f.os ELSE b.os END AS os,
         CAST(coalesce(f.views, 0) AS BIGINT) AS views, CAST(coalesce(f.likes, 0) AS BIGINT) AS likes,
         CAST(coalesce(s.messages_sent, 0) AS BIGINT) AS messages_sent,
         CAST(coalesce(s.users_sent, 0) AS BIGINT) AS users_sent,
         CAST(coalesce(r.messages_received, 0) AS BIGINT) AS messages_received,
         CAST(coalesce(r.users_received, 0) AS BIGINT) AS users_received
  FROM users u LEFT JOIN f USING (user_id) LEFT JOIN sent s USING (user_id)
  LEFT JOIN received r USING (user_id) LEFT JOIN fallback b USING (user_id)
)
SELECT DATE '2026-03-29' AS event_date, 'os' AS dimension, coalesce(os, 'unknown') AS dimension_value,
       CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received, CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received, CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM facts GROUP BY os
UNION ALL
SELECT DATE '2026-03-29', 'gender', coalesce(CAST(gender AS VARCHAR), 'unknown'),
       CAST(sum(views) AS BIGINT), CAST(sum(likes) AS BIGINT), CAST(sum(messages_received) AS BIGINT),
       CAST(sum(messages_sent) AS BIGINT), CAST(sum(users_received) AS BIGINT), CAST(sum(users_sent) AS BIGINT)
FROM facts GROUP BY gender
UNION ALL
SELECT DATE '2026-03-29', 'age', coalesce(CAST(age AS VARCHAR), 'unknown'),
       CAST(sum(views) AS BIGINT), CAST(sum(likes) AS BIGINT), CAST(sum(messages_received) AS BIGINT),
       CAST(sum(messages_sent) AS BIGINT), CAST(sum(users_received) AS BIGINT), CAST(sum(users_sent) AS BIGINT)
FROM facts GROUP BY age
