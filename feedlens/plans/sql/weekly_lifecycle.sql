-- Per Monday week: retained, new (returning users included) and gone (negative) feed users;
-- no gone row for the week after the week of 2026-03-30.
WITH weeks AS (
  SELECT DISTINCT user_id, date_trunc('week', CAST(timezone('UTC', ts) AS DATE))::DATE AS week
  FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')
), present AS (
  SELECT w.week AS this_week, w.user_id,
         CASE WHEN EXISTS (SELECT 1 FROM weeks p WHERE p.user_id = w.user_id AND p.week = w.week - 7)
              THEN 'retained' ELSE 'new' END AS status
  FROM weeks w
), gone AS (
  SELECT w.week + 7 AS this_week, w.user_id, 'gone' AS status FROM weeks w
  WHERE NOT EXISTS (SELECT 1 FROM weeks n WHERE n.user_id = w.user_id AND n.week = w.week + 7)
    AND w.week + 7 <= DATE '2026-03-30'
)
SELECT this_week, status,
       CAST(CASE WHEN status = 'gone' THEN -count(DISTINCT user_id) ELSE count(DISTINCT user_id) END AS BIGINT)
         AS num_users
FROM (SELECT * FROM present UNION ALL SELECT * FROM gone)
GROUP BY this_week, status
