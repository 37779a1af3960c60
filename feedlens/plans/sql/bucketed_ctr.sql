-- Users, views, likes and pooled CTR per (group, salted hash bucket of 50) of experiment 9102.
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
, hashed AS (SELECT exp_group, user_id, views, likes, md5(CAST(user_id AS VARCHAR) || '-' || (SELECT any_value(bucket_salt) FROM arms)) AS h FROM units)
, bucketed AS (SELECT *, CAST(((((((('0x' || substr(h, 1, 8))::BIGINT % 50) * 4294967296 + ('0x' || substr(h, 9, 8))::BIGINT) % 50) * 4294967296 + ('0x' || substr(h, 17, 8))::BIGINT) % 50) * 4294967296 + ('0x' || substr(h, 25, 8))::BIGINT) % 50 AS INTEGER) AS bucket FROM hashed)
SELECT exp_group, bucket, CAST(count(*) AS BIGINT) AS users, CAST(sum(views) AS BIGINT) AS views,
       CAST(sum(likes) AS BIGINT) AS likes, sum(likes)::DOUBLE / nullif(sum(views), 0) AS ctr
FROM bucketed GROUP BY exp_group, bucket
