-- Alert rows for the series whose latest bucket (2026-03-19 00:00 to 2026-03-26 20:15 UTC) lies strictly outside
-- the blended band: a readable message and the relative deviation min(|1 - x / lower|, |1 - x / upper|).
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
, seasonal_iqr_slot AS (
  SELECT metric, os, strftime(ts, '%H:%M') AS hm, quantile_cont(value, 0.25) AS q25, quantile_cont(value, 0.75) AS q75
  FROM positioned WHERE NOT evaluated GROUP BY ALL
), seasonal_iqr_joined AS (
  SELECT e.metric, e.os, e.ts, e.value, q25 - 3 * (q75 - q25) AS lower, q75 + 3 * (q75 - q25) AS upper
  FROM positioned e LEFT JOIN seasonal_iqr_slot s ON e.metric = s.metric AND e.os IS NOT DISTINCT FROM s.os
    AND strftime(e.ts, '%H:%M') = s.hm
  WHERE e.evaluated
)
, seasonal_iqr AS (
  SELECT metric, os, ts, value, avg(lower) OVER s AS lower, avg(upper) OVER s AS upper FROM seasonal_iqr_joined
WINDOW s AS (PARTITION BY metric, os ORDER BY ts ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
)
, seasonal_sigma_slot AS (
  SELECT metric, os, strftime(ts, '%H:%M') AS hm, avg(value) AS mu, stddev_samp(value) AS sd
  FROM positioned WHERE NOT evaluated GROUP BY ALL
), seasonal_sigma_joined AS (
  SELECT e.metric, e.os, e.ts, e.value, mu - 3 * sd AS lower, mu + 3 * sd AS upper
  FROM positioned e LEFT JOIN seasonal_sigma_slot s ON e.metric = s.metric AND e.os IS NOT DISTINCT FROM s.os
    AND strftime(e.ts, '%H:%M') = s.hm
  WHERE e.evaluated
)
, seasonal_sigma AS (
  SELECT metric, os, ts, value, avg(lower) OVER s AS lower, avg(upper) OVER s AS upper FROM seasonal_sigma_joined
WINDOW s AS (PARTITION BY metric, os ORDER BY ts ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
)
, previous_day_iqr_stats AS (
  SELECT metric, os, ts,
         CASE WHEN count(value) OVER w = 5 THEN quantile_cont(value, 0.25) OVER w - 3 * (quantile_cont(value, 0.75) OVER w - quantile_cont(value, 0.25) OVER w) END AS lower,
         CASE WHEN count(value) OVER w = 5 THEN quantile_cont(value, 0.75) OVER w + 3 * (quantile_cont(value, 0.75) OVER w - quantile_cont(value, 0.25) OVER w) END AS upper
  FROM positioned
  WINDOW w AS (PARTITION BY metric, os ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
), previous_day_iqr_shifted AS (
  SELECT e.metric, e.os, e.ts, e.value, p.lower, p.upper
  FROM positioned e LEFT JOIN previous_day_iqr_stats p ON e.metric = p.metric AND e.os IS NOT DISTINCT FROM p.os
    AND e.ts = p.ts + INTERVAL 1 DAY
  WHERE e.evaluated
)
, previous_day_iqr AS (
  SELECT metric, os, ts, value, avg(lower) OVER s AS lower, avg(upper) OVER s AS upper FROM previous_day_iqr_shifted
WINDOW s AS (PARTITION BY metric, os ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
)
, previous_day_sigma_stats AS (
  SELECT metric, os, ts,
         CASE WHEN count(value) OVER w = 5 THEN avg(value) OVER w - 3 * stddev_samp(value) OVER w END AS lower,
         CASE WHEN count(value) OVER w = 5 THEN avg(value) OVER w + 3 * stddev_samp(value) OVER w END AS upper
  FROM positioned
  WINDOW w AS (PARTITION BY metric, os ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
), previous_day_sigma_shifted AS (
  SELECT e.metric, e.os, e.ts, e.value, p.lower, p.upper
  FROM positioned e LEFT JOIN previous_day_sigma_stats p ON e.metric = p.metric AND e.os IS NOT DISTINCT FROM p.os
    AND e.ts = p.ts + INTERVAL 1 DAY
  WHERE e.evaluated
)
, previous_day_sigma AS (
  SELECT metric, os, ts, value, avg(lower) OVER s AS lower, avg(upper) OVER s AS upper FROM previous_day_sigma_shifted
WINDOW s AS (PARTITION BY metric, os ORDER BY ts ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING)
)
, trailing_iqr_stats AS (
  SELECT metric, os, ts, value, evaluated,
         CASE WHEN count(value) OVER w = 5 THEN quantile_cont(value, 0.25) OVER w - 3 * (quantile_cont(value, 0.75) OVER w - quantile_cont(value, 0.25) OVER w) END AS lower,
         CASE WHEN count(value) OVER w = 5 THEN quantile_cont(value, 0.75) OVER w + 3 * (quantile_cont(value, 0.75) OVER w - quantile_cont(value, 0.25) OVER w) END AS upper
  FROM positioned
  WINDOW w AS (PARTITION BY metric, os ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
, trailing_iqr AS (
  SELECT metric, os, ts, value, lower, upper FROM trailing_iqr_stats WHERE evaluated
)
, trailing_sigma_stats AS (
  SELECT metric, os, ts, value, evaluated,
         CASE WHEN count(value) OVER w = 5 THEN avg(value) OVER w - 3 * stddev_samp(value) OVER w END AS lower,
         CASE WHEN count(value) OVER w = 5 THEN avg(value) OVER w + 3 * stddev_samp(value) OVER w END AS upper
  FROM positioned
  WINDOW w AS (PARTITION BY metric, os ORDER BY ts ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
, trailing_sigma AS (
  SELECT metric, os, ts, value, lower, upper FROM trailing_sigma_stats WHERE evaluated
)
, bands AS (
  SELECT a.metric, a.os, a.ts, a.value,
         a.lower AS l_seasonal_iqr, a.upper AS u_seasonal_iqr,
         b.lower AS l_seasonal_sigma, b.upper AS u_seasonal_sigma,
         c.lower AS l_previous_day_iqr, c.upper AS u_previous_day_iqr,
         d.lower AS l_previous_day_sigma, d.upper AS u_previous_day_sigma,
         e.lower AS l_trailing_iqr, e.upper AS u_trailing_iqr,
         f.lower AS l_trailing_sigma, f.upper AS u_trailing_sigma
  FROM seasonal_iqr a
  JOIN seasonal_sigma b ON b.metric = a.metric AND b.os IS NOT DISTINCT FROM a.os AND b.ts = a.ts
  JOIN previous_day_iqr c ON c.metric = a.metric AND c.os IS NOT DISTINCT FROM a.os AND c.ts = a.ts
  JOIN previous_day_sigma d ON d.metric = a.metric AND d.os IS NOT DISTINCT FROM a.os AND d.ts = a.ts
  JOIN trailing_iqr e ON e.metric = a.metric AND e.os IS NOT DISTINCT FROM a.os AND e.ts = a.ts
  JOIN trailing_sigma f ON f.metric = a.metric AND f.os IS NOT DISTINCT FROM a.os AND f.ts = a.ts
), exponents AS (
  SELECT *, 1.5 * l_seasonal_iqr / least(l_seasonal_iqr, l_seasonal_sigma, l_previous_day_iqr, l_previous_day_sigma, l_trailing_iqr, l_trailing_sigma) AS el_seasonal_iqr, 1.5 * l_seasonal_sigma / least(l_seasonal_iqr, l_seasonal_sigma, l_previous_day_iqr, l_previous_day_sigma, l_trailing_iqr, l_trailing_sigma) AS el_seasonal_sigma, 1.5 * l_previous_day_iqr / least(l_seasonal_iqr, l_seasonal_sigma, l_previous_day_iqr, l_previous_day_sigma, l_trailing_iqr, l_trailing_sigma) AS el_previous_day_iqr, 1.5 * l_previous_day_sigma / least(l_seasonal_iqr, l_seasonal_sigma, l_previous_day_iqr, l_previous_day_sigma, l_trailing_iqr, l_trailing_sigma) AS el_previous_day_sigma, 1.5 * l_trailing_iqr / least(l_seasonal_iqr, l_seasonal_sigma, l_previous_day_iqr, l_previous_day_sigma, l_trailing_iqr, l_trailing_sigma) AS el_trailing_iqr, 1.5 * l_trailing_sigma / least(l_seasonal_iqr, l_seasonal_sigma, l_previous_day_iqr, l_previous_day_sigma, l_trailing_iqr, l_trailing_sigma) AS el_trailing_sigma,
         -0.6 * u_seasonal_iqr / greatest(u_seasonal_iqr, u_seasonal_sigma, u_previous_day_iqr, u_previous_day_sigma, u_trailing_iqr, u_trailing_sigma) AS eu_seasonal_iqr, -0.6 * u_seasonal_sigma / greatest(u_seasonal_iqr, u_seasonal_sigma, u_previous_day_iqr, u_previous_day_sigma, u_trailing_iqr, u_trailing_sigma) AS eu_seasonal_sigma, -0.6 * u_previous_day_iqr / greatest(u_seasonal_iqr, u_seasonal_sigma, u_previous_day_iqr, u_previous_day_sigma, u_trailing_iqr, u_trailing_sigma) AS eu_previous_day_iqr, -0.6 * u_previous_day_sigma / greatest(u_seasonal_iqr, u_seasonal_sigma, u_previous_day_iqr, u_previous_day_sigma, u_trailing_iqr, u_trailing_sigma) AS eu_previous_day_sigma, -0.6 * u_trailing_iqr / greatest(u_seasonal_iqr, u_seasonal_sigma, u_previous_day_iqr, u_previous_day_sigma, u_trailing_iqr, u_trailing_sigma) AS eu_trailing_iqr, -0.6 * u_trailing_sigma / greatest(u_seasonal_iqr, u_seasonal_sigma, u_previous_day_iqr, u_previous_day_sigma, u_trailing_iqr, u_trailing_sigma) AS eu_trailing_sigma,
         least(l_seasonal_iqr, l_seasonal_sigma, l_previous_day_iqr, l_previous_day_sigma, l_trailing_iqr, l_trailing_sigma) AS lo_scale, greatest(u_seasonal_iqr, u_seasonal_sigma, u_previous_day_iqr, u_previous_day_sigma, u_trailing_iqr, u_trailing_sigma) AS hi_scale
  FROM bands
), shifted_weights AS (
  SELECT *, exp(el_seasonal_iqr - greatest(el_seasonal_iqr, el_seasonal_sigma, el_previous_day_iqr, el_previous_day_sigma, el_trailing_iqr, el_trailing_sigma)) AS wl_seasonal_iqr, exp(el_seasonal_sigma - greatest(el_seasonal_iqr, el_seasonal_sigma, el_previous_day_iqr, el_previous_day_sigma, el_trailing_iqr, el_trailing_sigma)) AS wl_seasonal_sigma, exp(el_previous_day_iqr - greatest(el_seasonal_iqr, el_seasonal_sigma, el_previous_day_iqr, el_previous_day_sigma, el_trailing_iqr, el_trailing_sigma)) AS wl_previous_day_iqr, exp(el_previous_day_sigma - greatest(el_seasonal_iqr, el_seasonal_sigma, el_previous_day_iqr, el_previous_day_sigma, el_trailing_iqr, el_trailing_sigma)) AS wl_previous_day_sigma, exp(el_trailing_iqr - greatest(el_seasonal_iqr, el_seasonal_sigma, el_previous_day_iqr, el_previous_day_sigma, el_trailing_iqr, el_trailing_sigma)) AS wl_trailing_iqr, exp(el_trailing_sigma - greatest(el_seasonal_iqr, el_seasonal_sigma, el_previous_day_iqr, el_previous_day_sigma, el_trailing_iqr, el_trailing_sigma)) AS wl_trailing_sigma,
         exp(eu_seasonal_iqr - greatest(eu_seasonal_iqr, eu_seasonal_sigma, eu_previous_day_iqr, eu_previous_day_sigma, eu_trailing_iqr, eu_trailing_sigma)) AS wu_seasonal_iqr, exp(eu_seasonal_sigma - greatest(eu_seasonal_iqr, eu_seasonal_sigma, eu_previous_day_iqr, eu_previous_day_sigma, eu_trailing_iqr, eu_trailing_sigma)) AS wu_seasonal_sigma, exp(eu_previous_day_iqr - greatest(eu_seasonal_iqr, eu_seasonal_sigma, eu_previous_day_iqr, eu_previous_day_sigma, eu_trailing_iqr, eu_trailing_sigma)) AS wu_previous_day_iqr, exp(eu_previous_day_sigma - greatest(eu_seasonal_iqr, eu_seasonal_sigma, eu_previous_day_iqr, eu_previous_day_sigma, eu_trailing_iqr, eu_trailing_sigma)) AS wu_previous_day_sigma, exp(eu_trailing_iqr - greatest(eu_seasonal_iqr, eu_seasonal_sigma, eu_previous_day_iqr, eu_previous_day_sigma, eu_trailing_iqr, eu_trailing_sigma)) AS wu_trailing_iqr, exp(eu_trailing_sigma - greatest(eu_seasonal_iqr, eu_seasonal_sigma, eu_previous_day_iqr, eu_previous_day_sigma, eu_trailing_iqr, eu_trailing_sigma)) AS wu_trailing_sigma
  FROM exponents
)
, blended AS (
SELECT metric, os, ts, value,
       CASE WHEN l_seasonal_iqr IS NOT NULL AND l_seasonal_sigma IS NOT NULL AND l_previous_day_iqr IS NOT NULL AND l_previous_day_sigma IS NOT NULL AND l_trailing_iqr IS NOT NULL AND l_trailing_sigma IS NOT NULL AND lo_scale <> 0
            THEN (wl_seasonal_iqr * l_seasonal_iqr + wl_seasonal_sigma * l_seasonal_sigma + wl_previous_day_iqr * l_previous_day_iqr + wl_previous_day_sigma * l_previous_day_sigma + wl_trailing_iqr * l_trailing_iqr + wl_trailing_sigma * l_trailing_sigma) / (wl_seasonal_iqr + wl_seasonal_sigma + wl_previous_day_iqr + wl_previous_day_sigma + wl_trailing_iqr + wl_trailing_sigma) END AS lower,
       CASE WHEN u_seasonal_iqr IS NOT NULL AND u_seasonal_sigma IS NOT NULL AND u_previous_day_iqr IS NOT NULL AND u_previous_day_sigma IS NOT NULL AND u_trailing_iqr IS NOT NULL AND u_trailing_sigma IS NOT NULL AND hi_scale <> 0
            THEN (wu_seasonal_iqr * u_seasonal_iqr + wu_seasonal_sigma * u_seasonal_sigma + wu_previous_day_iqr * u_previous_day_iqr + wu_previous_day_sigma * u_previous_day_sigma + wu_trailing_iqr * u_trailing_iqr + wu_trailing_sigma * u_trailing_sigma) / (wu_seasonal_iqr + wu_seasonal_sigma + wu_previous_day_iqr + wu_previous_day_sigma + wu_trailing_iqr + wu_trailing_sigma) END AS upper
FROM shifted_weights
)
, flags AS (
  SELECT metric, os, ts, value, lower, upper, coalesce(value < lower OR value > upper, false) AS is_anomaly
  FROM (SELECT *, row_number() OVER (PARTITION BY metric, os ORDER BY ts DESC) AS r FROM blended)
  WHERE r = 1
), deviations AS (
  SELECT *, CASE
      WHEN lower = 0 AND upper = 0 THEN NULL
      WHEN lower = 0 THEN abs(1 - value / upper)
      WHEN upper = 0 THEN abs(1 - value / lower)
      ELSE least(abs(1 - value / lower), abs(1 - value / upper)) END AS deviation
  FROM flags WHERE is_anomaly
)
SELECT metric, os, ts, value, lower, upper,
       printf('Metric %s in slice %s: current value %s, %.2f%% outside the allowed band [%s, %s]',
              metric, coalesce(os, 'unknown'), format('{:,.2f}', value), deviation * 100,
              format('{:,.2f}', lower), format('{:,.2f}', upper)) AS message,
       deviation
FROM deviations
