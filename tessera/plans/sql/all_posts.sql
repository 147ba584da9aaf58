-- The post rows as they are.
SELECT tweet_id, user_id, user_name, geo, tweet, lang, created_at, received_at FROM tweets
