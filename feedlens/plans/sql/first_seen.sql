-- Each feed user's first active UTC day over the whole table, and its Monday.
SELECT user_id, min(CAST(timezone('UTC', ts) AS DATE)) AS first_day,
       date_trunc('week', min(CAST(timezone('UTC', ts) AS DATE)))::DATE AS first_week
FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')
GROUP BY user_id
