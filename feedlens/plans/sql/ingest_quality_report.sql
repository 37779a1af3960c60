-- Raw feed rows per UTC event day and validation outcome (first match wins).
WITH groups AS (
  SELECT *, count(*) AS copies FROM feed_actions GROUP BY ALL
), outcomes AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS event_date,
         CASE WHEN action IS NULL OR lower(trim(action)) NOT IN ('view', 'like') THEN 'unknown_action'
              WHEN post_id IS NULL THEN 'missing_post'
              WHEN received_at > ts + INTERVAL 1 HOUR THEN 'late'
              ELSE 'clean' END AS outcome,
         1 AS n
  FROM groups
  UNION ALL
  SELECT CAST(timezone('UTC', ts) AS DATE), 'duplicate', copies - 1 FROM groups WHERE copies > 1
)
SELECT event_date, outcome, CAST(sum(n) AS BIGINT) AS rows FROM outcomes GROUP BY ALL
