-- The daily summary of every UTC event day: user facts per day summed by os, by gender and by age.
WITH f AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS event_date, user_id,
         count_if(lower(trim(action)) = 'view') AS views, count_if(lower(trim(action)) = 'like') AS likes,
         min(age) AS age, min(gender) AS gender, min(os) AS os
  FROM (SELECT DISTINCT * FROM feed_actions) WHERE lower(trim(action)) IN ('view', 'like')
  GROUP BY ALL
), m AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS event_date, user_id, receiver_id
  FROM (SELECT DISTINCT * FROM message_actions)
), sent AS (
  SELECT event_date, user_id, count(*) AS messages_sent, count(DISTINCT receiver_id) AS users_sent
  FROM m GROUP BY ALL
), received AS (
  SELECT event_date, receiver_id AS user_id, count(*) AS messages_received, count(DISTINCT user_id) AS users_received
  FROM m WHERE receiver_id IS NOT NULL GROUP BY ALL
), users AS (
  SELECT event_date, user_id FROM f UNION SELECT event_date, user_id FROM sent
  UNION SELECT event_date, user_id FROM received
), profiles AS (
  SELECT user_id, age, gender, os FROM feed_actions UNION SELECT user_id, age, gender, os FROM message_actions
), fallback AS (
  SELECT user_id, age, gender, os FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY age ASC NULLS LAST, gender ASC NULLS LAST,
                                 os ASC NULLS LAST) AS r
    FROM profiles)
  WHERE r = 1
), facts AS (
  SELECT u.event_date, u.user_id,
         CASE WHEN f.user_id IS NOT NULL THEN f.age ELSE b.age END AS age,
         CASE WHEN f.user_id IS NOT NULL THEN f.gender ELSE b.gender END AS gender,
         CASE WHEN f.user_id IS NOT NULL THEN f.os ELSE b.os END AS os,
         coalesce(f.views, 0) AS views, coalesce(f.likes, 0) AS likes,
         coalesce(s.messages_sent, 0) AS messages_sent, coalesce(s.users_sent, 0) AS users_sent,
         coalesce(r.messages_received, 0) AS messages_received, coalesce(r.users_received, 0) AS users_received
  FROM users u LEFT JOIN f USING (event_date, user_id) LEFT JOIN sent s USING (event_date, user_id)
  LEFT JOIN received r USING (event_date, user_id) LEFT JOIN fallback b ON b.user_id = u.user_id
), long AS (
  SELECT event_date, 'os' AS dimension, coalesce(os, 'unknown') AS dimension_value, * EXCLUDE (event_date)
  FROM facts
  UNION ALL SELECT event_date, 'gender', coalesce(CAST(gender AS VARCHAR), 'unknown'), * EXCLUDE (event_date) FROM facts
  UNION ALL SELECT event_date, 'age', coalesce(CAST(age AS VARCHAR), 'unknown'), * EXCLUDE (event_date) FROM facts
)
SELECT event_date, dimension, dimension_value, CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received, CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received, CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM long GROUP BY event_date, dimension, dimension_value
