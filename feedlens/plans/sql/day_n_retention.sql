-- Day-10 retention of feed cohorts by start day and source; cohorts without returners absent.
WITH days AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', ts) AS DATE) AS day, source FROM feed_actions
  WHERE lower(trim(action)) IN ('view', 'like')
), starts AS (
  SELECT user_id, min(day) AS start_date FROM days GROUP BY user_id
), cells AS (
  SELECT s.start_date, d.source, count(DISTINCT d.user_id) AS cohort,
         count(DISTINCT d.user_id) FILTER (WHERE d.day = s.start_date + 10) AS returned
  FROM days d JOIN starts s USING (user_id)
  GROUP BY s.start_date, d.source
)
SELECT start_date, start_date + 10 AS day, source,
       round_even(100.0::DOUBLE * returned / cohort * 100, 0) / 100 AS retention
FROM cells WHERE returned > 0
