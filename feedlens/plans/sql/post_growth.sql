-- Distinct posts through 2026-03-29 and the posts new that day (first seen within the
-- seven days before it) as a truncated percentage.
WITH rows AS (
  SELECT post_id, CAST(timezone('UTC', ts) AS DATE) AS day FROM feed_actions
  WHERE lower(trim(action)) IN ('view', 'like') AND post_id IS NOT NULL
), per_post AS (
  SELECT post_id, min(day) FILTER (WHERE day >= DATE '2026-03-22') AS first_recent
  FROM rows WHERE day <= DATE '2026-03-29' GROUP BY post_id
), totals AS (
  SELECT count(*) AS total_posts, count_if(first_recent = DATE '2026-03-29') AS new_posts FROM per_post
)
SELECT DATE '2026-03-29' AS day, CAST(total_posts AS BIGINT) AS total_posts, CAST(new_posts AS BIGINT) AS new_posts,
       CAST(trunc(100.0::DOUBLE * new_posts / nullif(total_posts, 0)) AS BIGINT) AS new_pct
FROM totals
