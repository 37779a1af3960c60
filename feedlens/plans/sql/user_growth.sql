-- Per service: users through 2026-03-29, users first seen that day, their share, and the
-- messenger audience as a truncated percentage of the feed audience.
WITH firsts AS (
  SELECT 'feed' AS service, user_id, min(CAST(timezone('UTC', ts) AS DATE)) AS first_day
  FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like') GROUP BY user_id
  UNION ALL
  SELECT 'message', user_id, min(CAST(timezone('UTC', ts) AS DATE)) FROM message_actions GROUP BY user_id
), per_service AS (
  SELECT service, count_if(first_day <= DATE '2026-03-29') AS total_users,
         count_if(first_day = DATE '2026-03-29') AS new_users
  FROM firsts GROUP BY service
)
SELECT service, CAST(total_users AS BIGINT) AS total_users, CAST(new_users AS BIGINT) AS new_users,
       round_even(100.0::DOUBLE * new_users / nullif(total_users, 0) * 100, 0) / 100 AS new_pct,
       CAST(trunc(100.0::DOUBLE * (SELECT total_users FROM per_service WHERE service = 'message')
                  / nullif((SELECT total_users FROM per_service WHERE service = 'feed'), 0)) AS BIGINT)
         AS share_of_feed_pct
FROM per_service
