-- Day-1 retention of feed and messenger per return day (2026-03-23 to 2026-03-29) and source.
WITH days AS (
  SELECT DISTINCT 'feed' AS service, user_id, CAST(timezone('UTC', ts) AS DATE) AS day, source
  FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like')
  UNION
  SELECT DISTINCT 'message', user_id, CAST(timezone('UTC', ts) AS DATE), source FROM message_actions
), starts AS (
  SELECT service, user_id, min(day) AS start_day FROM days GROUP BY ALL
), cohort AS (
  SELECT d.service, d.user_id, d.source, s.start_day + 1 AS day
  FROM days d JOIN starts s USING (service, user_id) WHERE d.day = s.start_day
), cells AS (
  SELECT c.service, c.day, c.source, count(*) AS cohort,
         count_if(EXISTS (SELECT 1 FROM days r WHERE r.service = c.service AND r.user_id = c.user_id
                          AND r.day = c.day AND r.source IS NOT DISTINCT FROM c.source)) AS returned
  FROM cohort c WHERE c.day BETWEEN DATE '2026-03-23' AND DATE '2026-03-29' GROUP BY ALL
), rates AS (
  SELECT service, day, source, round_even(100.0::DOUBLE * returned / cohort * 100, 0) / 100 AS retention FROM cells
)
SELECT f.day, f.source, f.retention AS feed_retention, m.retention AS message_retention
FROM rates f JOIN rates m ON f.day = m.day AND f.source IS NOT DISTINCT FROM m.source
WHERE f.service = 'feed' AND m.service = 'message'
