-- Previous-day iqr band (a = 3): five rows centred on the same time a day earlier, smoothed
-- over five rows of each series' last 96 rows.
WITH f AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', ts)) AS ts, os, count(DISTINCT user_id) AS dau_feed,
         count_if(lower(trim(action)) = 'view') AS views, count_if(lower(trim(action)) = 'like') AS likes
  FROM (SELECT DISTINCT * FROM feed_actions)
  WHERE lower(trim(action)) IN ('view', 'like')
    AND timezone('UTC', ts) >= TIMESTAMP '2026-03-19 00:00:00' AND timezone('UTC', ts) < TIMESTAMP '2026-03-26 20:15:00'
  GROUP BY ALL
), m AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', ts)) AS ts, os, count(DISTINCT user_id) AS dau_mess,
         count(*) AS messages
  FROM (SELECT DISTINCT * FROM message_actions)
  WHERE timezone('UTC', ts) >= TIMESTAMP '2026-03-19 00:00:00' AND timezone('UTC', ts) < TIMESTAMP '2026-03-26 20:15:00'
  GROUP BY ALL
), buckets AS (
  SELECT f.ts, strftime(f.ts, '%H:%M') AS hm, f.os, CAST(dau_feed AS BIGINT) AS dau_feed, CAST(views AS BIGINT) AS views,
         CAST(likes AS BIGINT) AS likes, round_even(100.0::DOUBLE * likes / nullif(views, 0) * 100, 0) / 100 AS ctr,
         CAST(dau_mess AS BIGINT) AS dau_mess, CAST(messages AS BIGINT) AS messages
  FROM f JOIN m ON f.ts = m.ts AND f.os IS NOT DISTINCT FROM m.os
)
, series AS (
  SELECT 'dau_feed' AS metric, os, ts, CAST(dau_feed AS DOUBLE) AS value FROM buckets
  UNION ALL SELECT 'views', os, ts, CAST(views AS DOUBLE) FROM buckets
  UNION ALL SELECT 'likes', os, ts, CAST(likes AS DOUBLE) FROM buckets
  UNION ALL SELECT 'ctr', os, ts, ctr FROM buckets
  UNION ALL SELECT 'dau_mess', os, ts, CAST(dau_mess AS DOUBLE) FROM buckets
  UNION ALL SELECT 'messages', os, ts, CAST(messages AS DOUBLE) FROM buckets
), positioned AS (
  SELECT metric, os, ts, value, row_number() OVER (PARTITION BY metric, os ORDER BY ts DESC) <= 96 AS evaluated
  FROM series
)
, stats AS (
  SELECT metric, os, ts,
         CASE WHEN count(value) OVER w = 5 THEN quantile_cont(value, 0.25) OVER w - 3 * (quantile_cont(value, 0.75) OVER w - quantile_cont(value, 0.25) OVER w) END AS lower,
         CASE WHEN count(value) OVER w = 5 THEN quantile_cont(value, 0.75) OVER w + 3 * (quantile_cont(value, 0.75) OVER w - quantile_cont(value, 0.25) OVER w) END AS upper
  FROM positioned
  WINDOW w AS (PARTITION BY metric, os ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
), shifted AS (
  SELECT e.metric, e.os, e.ts, e.value, p.lower, p.upper
  FROM positioned e LEFT JOIN stats p ON e.metric = p.metric AND e.os IS NOT DISTINCT FROM p.os
    AND e.ts = p.ts + INTERVAL 1 DAY
  WHERE e.evaluated
)
SELECT metric, os, ts, value, avg(lower) OVER s AS lower, avg(upper) OVER s AS upper FROM shifted
WINDOW s AS (PARTITION BY metric, os ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
