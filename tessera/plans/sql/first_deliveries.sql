-- One row per tweet_id: the delivery with the smallest received_at.
SELECT tweet_id, user_id, user_name, geo, tweet, lang, created_at, received_at
FROM (SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY received_at) AS rn FROM tweets)
WHERE rn = 1
