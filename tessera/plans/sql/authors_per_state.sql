-- Distinct authors of matching posts per state.
SELECT c.state, count(DISTINCT t.user_id) AS users
FROM tweets t JOIN city_states c ON t.geo = c.city
GROUP BY c.state
