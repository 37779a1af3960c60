-- Welch's test of linearized likes per experiment, less what users did before it explains; p-values are left out.
WITH daily AS (
  SELECT exp_group, user_id, CAST(timezone('UTC', ts) AS DATE) AS day,
         count_if(lower(trim(action)) = 'view') AS views, count_if(lower(trim(action)) = 'like') AS likes
  FROM (SELECT DISTINCT * FROM feed_actions) WHERE lower(trim(action)) IN ('view', 'like') GROUP BY ALL
), catalogue AS (
  SELECT *, CASE WHEN arm IN ('control', 'a') THEN 'a' ELSE 'b' END AS side FROM experiment_arms
), units AS (
  SELECT experiment_id, side, exp_group, user_id, start_date, end_date, sum(views) AS views, sum(likes) AS likes
  FROM daily JOIN catalogue USING (exp_group) WHERE day BETWEEN start_date AND end_date
  GROUP BY ALL
), rate AS (
  SELECT experiment_id, sum(likes)::DOUBLE / sum(views) AS c FROM units WHERE side = 'a' GROUP BY 1
), past AS (
  SELECT experiment_id, side, u.exp_group, u.user_id, sum(d.views) AS views, sum(d.likes) AS likes
  FROM units u JOIN daily d USING (user_id)
  WHERE d.day < start_date AND d.day >= start_date - (end_date - start_date + 1)::INTEGER GROUP BY ALL
), xy AS (
  SELECT experiment_id, side, u.likes - c * u.views AS y, coalesce(p.likes - c * p.views, 0) AS x
  FROM units u JOIN rate USING (experiment_id) LEFT JOIN past p USING (experiment_id, side, exp_group, user_id)
), fit AS (
  SELECT experiment_id, coalesce(covar_samp(x, y) / nullif(var_samp(x), 0), 0) AS theta, avg(x) AS mx, var_samp(y) AS vy FROM xy GROUP BY 1
), z AS (
  SELECT experiment_id, side, theta, vy, y - theta * (x - mx) AS z FROM xy JOIN fit USING (experiment_id)
), sides AS (
  SELECT experiment_id, theta, vy, var_samp(z) AS vz, count_if(side = 'a') AS users_a, count_if(side = 'b') AS users_b,
         avg(z) FILTER (side = 'a') AS ma, avg(z) FILTER (side = 'b') AS mb,
         var_samp(z) FILTER (side = 'a') AS va, var_samp(z) FILTER (side = 'b') AS vb
  FROM z GROUP BY ALL
)
SELECT experiment_id, users_a, users_b, theta, mb - ma AS effect, (mb - ma) / sqrt(va / users_a + vb / users_b) AS statistic,
       vz / nullif(vy, 0) AS variance_left
FROM sides
