-- Every (start day, source, offset) retention cell with active users.
WITH days AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', ts) AS DATE) AS day, source FROM feed_actions
  WHERE lower(trim(action)) IN ('view', 'like')
), starts AS (
  SELECT user_id, min(day) AS start_date FROM days GROUP BY user_id
), tagged AS (
  SELECT d.*, s.start_date FROM days d JOIN starts s USING (user_id)
), cohorts AS (
  SELECT start_date, source, count(DISTINCT user_id) AS cohort FROM tagged GROUP BY ALL
), cells AS (
  SELECT start_date, source, CAST(day - start_date AS INTEGER) AS "offset", count(DISTINCT user_id) AS active
  FROM tagged GROUP BY ALL
)
SELECT c.start_date, c.source, c."offset", CAST(c.active AS BIGINT) AS active, CAST(k.cohort AS BIGINT) AS cohort,
       round_even(100.0::DOUBLE * c.active / k.cohort * 100, 0) / 100 AS retention
FROM cells c JOIN cohorts k ON c.start_date = k.start_date AND c.source IS NOT DISTINCT FROM k.source
