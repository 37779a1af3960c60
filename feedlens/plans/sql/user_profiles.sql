-- Every distinct (user, age, gender, os) seen as a row's own values in either log.
SELECT user_id, age, gender, os FROM feed_actions
UNION
SELECT user_id, age, gender, os FROM message_actions
