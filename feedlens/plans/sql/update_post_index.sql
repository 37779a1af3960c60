-- First day, views and likes of every post over the whole log.
SELECT post_id, min(CAST(timezone('UTC', ts) AS DATE)) AS first_day,
       count_if(lower(trim(action)) = 'view')::BIGINT AS views, count_if(lower(trim(action)) = 'like')::BIGINT AS likes
FROM (SELECT DISTINCT * FROM feed_actions)
WHERE lower(trim(action)) IN ('view', 'like') AND post_id IS NOT NULL
GROUP BY post_id
