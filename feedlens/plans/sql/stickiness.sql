-- Daily DAU over calendar-month MAU in percent per service, 2026-03-23 to 2026-03-29.
WITH days AS (
  SELECT DISTINCT 'feed' AS service, user_id, CAST(timezone('UTC', ts) AS DATE) AS day
  FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')
  UNION
  SELECT DISTINCT 'message', user_id, CAST(timezone('UTC', ts) AS DATE) FROM message_actions
), dau AS (
  SELECT service, day, count(*) AS dau FROM days
  WHERE day BETWEEN DATE '2026-03-23' AND DATE '2026-03-29' GROUP BY ALL
), mau AS (
  SELECT service, date_trunc('month', day)::DATE AS month, count(DISTINCT user_id) AS mau FROM days GROUP BY ALL
)
SELECT d.day, d.service, round_even(100.0::DOUBLE * d.dau / m.mau * 100, 0) / 100 AS stickiness
FROM dau d JOIN mau m ON d.service = m.service AND date_trunc('month', d.day)::DATE = m.month
