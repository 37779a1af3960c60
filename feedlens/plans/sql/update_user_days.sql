-- Views, likes and messages of every user per day and source, over all arrivals.
WITH events AS (
  SELECT timezone('UTC', ts)::DATE AS day, user_id, source, lower(trim(action)) AS kind
  FROM (SELECT DISTINCT * FROM feed_actions) WHERE lower(trim(action)) IN ('view', 'like')
  UNION ALL
  SELECT timezone('UTC', ts)::DATE, user_id, source, 'message' FROM (SELECT DISTINCT * FROM message_actions)
)
SELECT day, user_id, source, count(*) FILTER (kind = 'view') AS views, count(*) FILTER (kind = 'like') AS likes,
       count(*) FILTER (kind = 'message') AS messages
FROM events GROUP BY ALL
