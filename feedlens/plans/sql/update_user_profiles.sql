-- The smallest (age, gender, os) of each user in either log, nulls before every value.
WITH rows AS (
  SELECT user_id, age, gender, os FROM feed_actions UNION SELECT user_id, age, gender, os FROM message_actions
)
SELECT user_id, age, gender, os FROM rows
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY age NULLS FIRST, gender NULLS FIRST, os NULLS FIRST) = 1
