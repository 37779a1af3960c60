-- Posts per day of first appearance from 2026-03-23 to 2026-03-29, looking back one day.
WITH rows AS (
  SELECT post_id, CAST(timezone('UTC', ts) AS DATE) AS day FROM feed_actions
  WHERE lower(trim(action)) IN ('view', 'like') AND post_id IS NOT NULL
), firsts AS (
  SELECT post_id, min(day) AS day FROM rows
  WHERE day BETWEEN DATE '2026-03-22' AND DATE '2026-03-29' GROUP BY post_id
)
SELECT day, CAST(count(*) AS BIGINT) AS new_posts FROM firsts
WHERE day >= DATE '2026-03-23' GROUP BY day
