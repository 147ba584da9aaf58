WITH posts AS (
    SELECT DISTINCT ON (tweet_id) * FROM tweets ORDER BY tweet_id, received_at
),
placed AS (
    SELECT p.user_id, p.tweet_id, c.state
    FROM posts p JOIN (SELECT DISTINCT city, state FROM city_states WHERE state IS NOT NULL) c ON p.geo = c.city
),
counted AS (SELECT user_id, state, count(*) AS posts FROM placed GROUP BY ALL),
totals AS (SELECT user_id, count(DISTINCT tweet_id) AS located_posts FROM placed GROUP BY ALL)
SELECT user_id, state, posts, located_posts
FROM counted JOIN totals USING (user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY posts DESC, state) = 1
