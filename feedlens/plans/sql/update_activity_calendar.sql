-- The distinct UTC days on which each user was active, by service and source.
WITH rows AS (
  SELECT 'feed' AS service, user_id, source, ts FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')
  UNION ALL SELECT 'message', user_id, source, ts FROM message_actions
)
SELECT service, user_id, source, list_sort(list(DISTINCT CAST(timezone('UTC', ts) AS DATE))) AS days
FROM rows GROUP BY service, user_id, source
