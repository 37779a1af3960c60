-- Day-1, day-10 and day-30 retention of every cohort known by 2026-03-30, also of those nobody returned from.
WITH days AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', ts) AS DATE) AS day, source FROM feed_actions
  WHERE lower(trim(action)) IN ('view', 'like') AND timezone('UTC', ts) < TIMESTAMP '2026-03-30'
), tagged AS (
  SELECT d.*, s.start_date FROM days d
  JOIN (SELECT user_id, min(day) AS start_date FROM days GROUP BY user_id) s USING (user_id)
), counts AS (
  SELECT start_date, source, count(DISTINCT user_id) AS cohort,
         count(*) FILTER (day = start_date + 1) AS r1, count(*) FILTER (day = start_date + 10) AS r10,
         count(*) FILTER (day = start_date + 30) AS r30
  FROM tagged GROUP BY ALL
)
SELECT start_date, source, cohort,
       CASE WHEN start_date + 1 < DATE '2026-03-30' THEN round_even(100.0::DOUBLE * r1 / cohort * 100, 0) / 100 END AS day_1,
       CASE WHEN start_date + 10 < DATE '2026-03-30' THEN round_even(100.0::DOUBLE * r10 / cohort * 100, 0) / 100 END AS day_10,
       CASE WHEN start_date + 30 < DATE '2026-03-30' THEN round_even(100.0::DOUBLE * r30 / cohort * 100, 0) / 100 END AS day_30
FROM counts
