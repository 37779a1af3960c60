-- Daily active users of the feed, the messenger (senders) and both, 2026-03-23 to 2026-03-29.
WITH f AS (
  SELECT DISTINCT CAST(timezone('UTC', ts) AS DATE) AS day, user_id FROM feed_actions
  WHERE lower(trim(action)) IN ('view', 'like')
), m AS (
  SELECT DISTINCT CAST(timezone('UTC', ts) AS DATE) AS day, user_id FROM message_actions
), both_ AS (
  SELECT day, user_id FROM f INTERSECT SELECT day, user_id FROM m
), days AS (
  SELECT day FROM f UNION SELECT day FROM m
)
SELECT d.day, s.service, CAST(coalesce(c.dau, 0) AS BIGINT) AS dau
FROM days d
CROSS JOIN (VALUES ('feed'), ('message'), ('both')) s(service)
LEFT JOIN (
  SELECT day, 'feed' AS service, count(*) AS dau FROM f GROUP BY day
  UNION ALL SELECT day, 'message', count(*) FROM m GROUP BY day
  UNION ALL SELECT day, 'both', count(*) FROM both_ GROUP BY day
) c ON c.day = d.day AND c.service = s.service
WHERE d.day BETWEEN DATE '2026-03-23' AND DATE '2026-03-29'
