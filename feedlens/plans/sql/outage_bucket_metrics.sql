-- Metrics per closed 15-minute bucket and os from 2026-03-19 00:00 to 2026-03-26 20:15 UTC, every bucket
-- of the span for every os seen in either log, zero counts where a log is silent.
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
), slices AS (
  SELECT os FROM f UNION SELECT os FROM m
), spine AS (
  SELECT s.os, g.generate_series AS ts
  FROM slices s, generate_series(TIMESTAMP '2026-03-19 00:00:00', TIMESTAMP '2026-03-26 20:00:00', INTERVAL 15 MINUTE) g
)
SELECT spine.ts, strftime(spine.ts, '%H:%M') AS hm, spine.os,
       CAST(coalesce(dau_feed, 0) AS BIGINT) AS dau_feed, CAST(coalesce(views, 0) AS BIGINT) AS views,
       CAST(coalesce(likes, 0) AS BIGINT) AS likes,
       round_even(100.0::DOUBLE * coalesce(likes, 0) / nullif(coalesce(views, 0), 0) * 100, 0) / 100 AS ctr,
       CAST(coalesce(dau_mess, 0) AS BIGINT) AS dau_mess, CAST(coalesce(messages, 0) AS BIGINT) AS messages
FROM spine
LEFT JOIN f ON f.ts = spine.ts AND f.os IS NOT DISTINCT FROM spine.os
LEFT JOIN m ON m.ts = spine.ts AND m.os IS NOT DISTINCT FROM spine.os
