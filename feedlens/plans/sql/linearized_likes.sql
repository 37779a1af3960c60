-- Linearized likes (likes minus control pooled CTR times views) of experiment 9103, control group 0.
WITH arms AS (
  SELECT * FROM experiment_arms WHERE experiment_id = 9103
), units AS (
  SELECT f.exp_group, a.arm, f.user_id, count_if(lower(trim(f.action)) = 'view') AS views,
         count_if(lower(trim(f.action)) = 'like') AS likes
  FROM (SELECT DISTINCT * FROM feed_actions) f JOIN arms a ON f.exp_group = a.exp_group
  WHERE lower(trim(f.action)) IN ('view', 'like')
    AND CAST(timezone('UTC', f.ts) AS DATE) BETWEEN (SELECT min(start_date) FROM arms) AND (SELECT max(end_date) FROM arms)
  GROUP BY ALL
)
, c AS (SELECT sum(likes)::DOUBLE / nullif(sum(views), 0) AS c FROM units WHERE exp_group = 0)
SELECT exp_group, user_id, CAST(views AS BIGINT) AS views, CAST(likes AS BIGINT) AS likes,
       likes - (SELECT c FROM c) * views AS lin_likes FROM units
