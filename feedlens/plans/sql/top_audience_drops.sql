-- The ten (country, city) segments with the largest drop in feed users from 2026-03-19 to 2026-03-20.
WITH seg AS (
  SELECT DISTINCT country, city, CAST(timezone('UTC', ts) AS DATE) AS day, user_id FROM feed_actions
  WHERE lower(trim(action)) IN ('view', 'like')
    AND CAST(timezone('UTC', ts) AS DATE) IN (DATE '2026-03-19', DATE '2026-03-20')
), counts AS (
  SELECT country, city, count_if(day = DATE '2026-03-19') AS users_a, count_if(day = DATE '2026-03-20') AS users_b
  FROM seg GROUP BY ALL
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY users_a - users_b DESC, country ASC NULLS FIRST, city ASC NULLS FIRST)
              AS INTEGER) AS rank,
         country, city, CAST(users_a AS BIGINT) AS users_a, CAST(users_b AS BIGINT) AS users_b,
         CAST(users_a - users_b AS BIGINT) AS delta
  FROM counts
)
SELECT * FROM ranked WHERE rank <= 10
