-- The first 20 post rows by tweet_id, then received_at.
SELECT CAST(row_number() OVER (ORDER BY tweet_id, received_at) AS INTEGER) AS position,
       tweet_id, user_id, user_name, geo, tweet, lang, created_at, received_at
FROM tweets
ORDER BY tweet_id, received_at
LIMIT 20
