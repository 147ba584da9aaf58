-- One row per tweet_id (first delivery) with the UTC day it was written.
SELECT tweet_id, user_id, user_name, geo, tweet, lang, created_at, received_at,
       CAST(timezone('UTC', created_at) AS DATE) AS day
FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY received_at) AS rn FROM tweets)
WHERE rn = 1
