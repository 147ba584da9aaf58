WITH posts AS (
    SELECT DISTINCT ON (tweet_id) * FROM tweets ORDER BY tweet_id, received_at
),
tagged AS (
    SELECT DISTINCT tweet_id, geo,
        lower(unnest(regexp_extract_all(tweet, '(?:^|[ \t\n\r])#([\p{L}\p{M}\p{Nd}_]+)', 1))) AS hashtag
    FROM posts
),
counted AS (
    SELECT c.state, t.hashtag, count(*) AS posts
    FROM tagged t JOIN (SELECT DISTINCT city, state FROM city_states) c ON t.geo = c.city
    GROUP BY ALL
)
SELECT state, row_number() OVER (PARTITION BY state ORDER BY posts DESC, hashtag)::INT AS position, hashtag, posts
FROM counted
QUALIFY position <= 10
