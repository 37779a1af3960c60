-- Equal-width histogram (50 bins, shared edges) of per-user CTR per group of experiment 9102.
WITH arms AS (
  SELECT * FROM experiment_arms WHERE experiment_id = 9102
), units AS (
  SELECT f.exp_group, a.arm, f.user_id, count_if(lower(trim(f.action)) = 'view') AS views,
         count_if(lower(trim(f.action)) = 'like') AS likes
  FROM (SELECT DISTINCT * FROM feed_actions) f JOIN arms a ON f.exp_group = a.exp_group
  WHERE lower(trim(f.action)) IN ('view', 'like')
    AND CAST(timezone('UTC', f.ts) AS DATE) BETWEEN (SELECT min(start_date) FROM arms) AND (SELECT max(end_date) FROM arms)
  GROUP BY ALL
)
, vals AS (SELECT exp_group, likes::DOUBLE / views AS x FROM units WHERE views > 0)
, edges AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 50.0::DOUBLE AS width FROM vals)
, binned AS (SELECT exp_group, CASE WHEN hi = lo THEN 1 ELSE least(CAST(floor((x - lo) / width) AS INTEGER) + 1, 50) END AS bin, lo, hi, width FROM vals, edges)
SELECT exp_group, bin, any_value(lo + (bin - 1) * width) AS bin_low,
       any_value(CASE WHEN hi = lo THEN hi ELSE lo + bin * width END) AS bin_high, CAST(count(*) AS BIGINT) AS count
FROM binned GROUP BY exp_group, bin
