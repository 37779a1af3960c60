-- Distinct feed users per (country, city) on 2026-03-19 and 2026-03-20 and the drop between them.
WITH seg AS (
  SELECT DISTINCT country, city, CAST(timezone('UTC', ts) AS DATE) AS day, user_id FROM feed_actions
  WHERE lower(trim(action)) IN ('view', 'like')
    AND CAST(timezone('UTC', ts) AS DATE) IN (DATE '2026-03-19', DATE '2026-03-20')
), counts AS (
  SELECT country, city, count_if(day = DATE '2026-03-19') AS users_a, count_if(day = DATE '2026-03-20') AS users_b
  FROM seg GROUP BY ALL
)
SELECT country, city, CAST(users_a AS BIGINT) AS users_a, CAST(users_b AS BIGINT) AS users_b,
       CAST(users_a - users_b AS BIGINT) AS delta
FROM counts ORDER BY delta DESC
