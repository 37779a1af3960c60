-- Week-1 (second week) retention of Monday-week feed cohorts by source.
WITH weeks AS (
  SELECT DISTINCT user_id, date_trunc('week', CAST(timezone('UTC', ts) AS DATE))::DATE AS week, source
  FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')
), starts AS (
  SELECT user_id, min(week) AS start_week FROM weeks GROUP BY user_id
), cells AS (
  SELECT s.start_week, w.source, count(DISTINCT w.user_id) AS cohort,
         count(DISTINCT w.user_id) FILTER (WHERE w.week = s.start_week + 7) AS returned
  FROM weeks w JOIN starts s USING (user_id)
  GROUP BY s.start_week, w.source
)
SELECT start_week, start_week + 7 AS week, source,
       round_even(100.0::DOUBLE * returned / cohort * 100, 0) / 100 AS retention
FROM cells WHERE returned > 0
