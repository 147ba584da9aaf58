-- Post rows that no lookup row matches.
SELECT tweet_id, user_id, geo, created_at, received_at
FROM tweets t
WHERE NOT EXISTS (SELECT 1 FROM city_states c WHERE c.city = t.geo)
