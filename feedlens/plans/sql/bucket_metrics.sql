-- Metrics per closed 15-minute bucket and os from 2026-03-19 00:00 to 2026-03-26 20:15 UTC, both logs present.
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
SELECT * FROM buckets
