-- Per feed user of 2026-03-29: views, likes and the separate minima of age, gender and os.
SELECT user_id, CAST(count_if(lower(trim(action)) = 'view') AS BIGINT) AS views,
       CAST(count_if(lower(trim(action)) = 'like') AS BIGINT) AS likes,
       min(age) AS age, min(gender) AS gender, min(os) AS os
FROM (SELECT DISTINCT * FROM feed_actions)
WHERE lower(trim(action)) IN ('view', 'like') AND CAST(timezone('UTC', ts) AS DATE) = DATE '2026-03-29'
GROUP BY user_id
