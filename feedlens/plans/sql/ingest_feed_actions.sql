-- Clean feed events: distinct rows whose action is view or like and whose post is known,
-- with the action normalized and the UTC event day added.
SELECT DISTINCT user_id, post_id, lower(trim(action)) AS action, timezone('UTC', ts) AS ts,
       timezone('UTC', received_at) AS received_at, CAST(timezone('UTC', ts) AS DATE) AS event_date,
       gender, age, country, city, os, source, exp_group
FROM (SELECT DISTINCT * FROM feed_actions)
WHERE lower(trim(action)) IN ('view', 'like') AND post_id IS NOT NULL
