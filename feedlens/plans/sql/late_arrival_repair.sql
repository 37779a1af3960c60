-- Full 15-minute metrics of every (bucket, os) that got rows after 2026-03-26 00:00 UTC
-- for events before it, over all rows of the bucket.
WITH touched AS (
  SELECT DISTINCT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', ts)) AS ts, os FROM (
    SELECT ts, received_at, os FROM feed_actions UNION ALL SELECT ts, received_at, os FROM message_actions)
  WHERE received_at > TIMESTAMPTZ '2026-03-26 00:00:00+00' AND ts < TIMESTAMPTZ '2026-03-26 00:00:00+00'
), f AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', ts)) AS ts, os, count(DISTINCT user_id) AS dau_feed,
         count_if(lower(trim(action)) = 'view') AS views, count_if(lower(trim(action)) = 'like') AS likes
  FROM (SELECT DISTINCT * FROM feed_actions) WHERE lower(trim(action)) IN ('view', 'like') GROUP BY ALL
), m AS (
  SELECT time_bucket(INTERVAL 15 MINUTE, timezone('UTC', ts)) AS ts, os, count(DISTINCT user_id) AS dau_mess,
         count(*) AS messages
  FROM (SELECT DISTINCT * FROM message_actions) GROUP BY ALL
)
SELECT f.ts, f.os, CAST(dau_feed AS BIGINT) AS dau_feed, CAST(views AS BIGINT) AS views,
       CAST(likes AS BIGINT) AS likes, round_even(100.0::DOUBLE * likes / nullif(views, 0) * 100, 0) / 100 AS ctr,
       CAST(dau_mess AS BIGINT) AS dau_mess, CAST(messages AS BIGINT) AS messages
FROM f JOIN m ON f.ts = m.ts AND f.os IS NOT DISTINCT FROM m.os
WHERE EXISTS (SELECT 1 FROM touched t WHERE t.ts = f.ts AND t.os IS NOT DISTINCT FROM f.os)
