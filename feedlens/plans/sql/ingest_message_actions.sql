-- Clean messages: distinct rows with a receiver, with the UTC event day added.
SELECT DISTINCT user_id, receiver_id, timezone('UTC', ts) AS ts, timezone('UTC', received_at) AS received_at,
       CAST(timezone('UTC', ts) AS DATE) AS event_date, gender, age, country, city, os, source
FROM message_actions WHERE receiver_id IS NOT NULL
