-- Distinct active feed users per Monday week and acquisition source, whole table.
SELECT date_trunc('week', CAST(timezone('UTC', ts) AS DATE))::DATE AS week_start, source,
       CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM feed_actions
WHERE lower(trim(action)) IN ('view', 'like')
GROUP BY ALL
