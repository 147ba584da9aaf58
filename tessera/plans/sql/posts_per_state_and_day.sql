-- Matching pairs per UTC day of writing and state.
SELECT CAST(timezone('UTC', t.created_at) AS DATE) AS day, c.state, count(*) AS count
FROM tweets t JOIN city_states c ON t.geo = c.city
GROUP BY 1, 2
