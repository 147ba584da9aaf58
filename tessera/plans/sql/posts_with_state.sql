-- Every matching (post row, lookup row) pair: the post columns and the state.
SELECT t.tweet_id, t.user_id, t.user_name, t.geo, t.tweet, t.lang, t.created_at, t.received_at, c.state
FROM tweets t JOIN city_states c ON t.geo = c.city
