-- Matching (post row, lookup row) pairs per state; a null state is a group.
SELECT c.state, count(*) AS count
FROM tweets t JOIN city_states c ON t.geo = c.city
GROUP BY c.state
