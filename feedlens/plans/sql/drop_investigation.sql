-- Distinct feed users on 2026-03-19 and 2026-03-20 in every segment of source, os, country and city.
WITH seen AS (
  SELECT user_id, source, os, country, city, CAST(timezone('UTC', ts) AS DATE) AS day FROM feed_actions
  WHERE lower(trim(action)) IN ('view', 'like')
    AND CAST(timezone('UTC', ts) AS DATE) IN (DATE '2026-03-19', DATE '2026-03-20')
), counts AS (
  SELECT concat_ws(',', CASE WHEN grouping(source) = 0 THEN 'source' END, CASE WHEN grouping(os) = 0 THEN 'os' END,
                   CASE WHEN grouping(country) = 0 THEN 'country' END, CASE WHEN grouping(city) = 0 THEN 'city' END) AS dimensions,
         source, os, country, city,
         count(DISTINCT user_id) FILTER (day = DATE '2026-03-19') AS users_a,
         count(DISTINCT user_id) FILTER (day = DATE '2026-03-20') AS users_b
  FROM seen GROUP BY CUBE (source, os, country, city)
)
SELECT *, users_a - users_b AS delta,
       round_even(100.0::DOUBLE * (users_a - users_b) / nullif(users_a, 0) * 100, 0) / 100 AS drop_pct
FROM counts WHERE dimensions <> ''
