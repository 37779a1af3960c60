-- Day-1 retention of feed and messenger per return day (2026-03-23 to 2026-03-29).
WITH days AS (
  SELECT DISTINCT 'feed' AS service, user_id, CAST(timezone('UTC', ts) AS DATE) AS day
  FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')
  UNION
  SELECT DISTINCT 'message', user_id, CAST(timezone('UTC', ts) AS DATE) FROM message_actions
), starts AS (
  SELECT service, user_id, min(day) AS start_day FROM days GROUP BY ALL
), cells AS (
  SELECT s.service, s.start_day + 1 AS day, count(*) AS cohort,
         count_if(EXISTS (SELECT 1 FROM days r WHERE r.service = s.service AND r.user_id = s.user_id
                          AND r.day = s.start_day + 1)) AS returned
  FROM starts s WHERE s.start_day + 1 BETWEEN DATE '2026-03-23' AND DATE '2026-03-29' GROUP BY ALL
), rates AS (
  SELECT service, day, round_even(100.0::DOUBLE * returned / cohort * 100, 0) / 100 AS retention FROM cells
)
SELECT f.day, f.retention AS feed_retention, m.retention AS message_retention
FROM rates f JOIN rates m ON f.day = m.day
WHERE f.service = 'feed' AND m.service = 'message'
