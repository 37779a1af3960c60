-- Exact users of the last 7 and 28 days per service, and who of them is new or gone against the days before.
WITH active AS (
  SELECT DISTINCT CAST(timezone('UTC', ts) AS DATE) AS day, user_id, 'feed' AS service FROM feed_actions
  WHERE lower(trim(action)) IN ('view', 'like')
  UNION SELECT DISTINCT CAST(timezone('UTC', ts) AS DATE), user_id, 'message' FROM message_actions
), windows AS (
  SELECT d.day, l.days FROM (SELECT DISTINCT day FROM active) d CROSS JOIN (VALUES (7), (28)) l(days)
), seen AS (
  SELECT w.day, w.days, a.user_id,
         bool_or(service = 'feed' AND a.day > w.day - w.days) AS f_now, bool_or(service = 'message' AND a.day > w.day - w.days) AS m_now,
         bool_or(service = 'feed' AND a.day <= w.day - w.days) AS f_old, bool_or(service = 'message' AND a.day <= w.day - w.days) AS m_old
  FROM windows w JOIN active a ON a.day <= w.day AND a.day > w.day - 2 * w.days GROUP BY ALL
), sides AS (
  SELECT day, days, 'feed' AS service, f_now AS n, f_old AS o FROM seen
  UNION ALL SELECT day, days, 'message', m_now, m_old FROM seen
  UNION ALL SELECT day, days, 'both', f_now AND m_now, f_old AND m_old FROM seen
)
SELECT day, days, service, count_if(n)::BIGINT AS users, count_if(n AND o)::BIGINT AS retained,
       count_if(n AND NOT o)::BIGINT AS "new", -count_if(o AND NOT n)::BIGINT AS gone
FROM sides GROUP BY day, days, service
