-- Distinct active feed users per UTC day and country, whole table.
SELECT CAST(timezone('UTC', ts) AS DATE) AS day, country, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM feed_actions
WHERE lower(trim(action)) IN ('view', 'like')
GROUP BY ALL
