-- Views, likes and unrounded CTR per (group, user) of experiment 9102 over its dates.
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
SELECT exp_group, arm, user_id, CAST(views AS BIGINT) AS views, CAST(likes AS BIGINT) AS likes,
       likes::DOUBLE / nullif(views, 0) AS ctr FROM units
