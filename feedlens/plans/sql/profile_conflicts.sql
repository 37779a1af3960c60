-- Users whose os, age or gender takes more than one value across their rows in either log.
WITH rows AS (
  SELECT user_id, os, age, gender, ts FROM feed_actions
  UNION ALL SELECT user_id, os, age, gender, ts FROM message_actions
), per_user AS (
  SELECT user_id, count(DISTINCT os) AS os_values, count(DISTINCT age) AS age_values,
         count(DISTINCT gender) AS gender_values, min(ts) AS first_ts, max(ts) AS last_ts
  FROM rows GROUP BY user_id
)
SELECT user_id, CAST(os_values AS BIGINT) AS os_values, CAST(age_values AS BIGINT) AS age_values,
       CAST(gender_values AS BIGINT) AS gender_values, timezone('UTC', first_ts) AS first_ts,
       timezone('UTC', last_ts) AS last_ts
FROM per_user WHERE os_values > 1 OR age_values > 1 OR gender_values > 1
