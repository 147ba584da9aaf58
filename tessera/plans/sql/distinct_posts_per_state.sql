-- Matching (distinct post, lookup row) pairs per state.
WITH p AS (SELECT DISTINCT tweet_id, geo FROM tweets)
SELECT c.state, count(*) AS count
FROM p JOIN city_states c ON p.geo = c.city
GROUP BY c.state
