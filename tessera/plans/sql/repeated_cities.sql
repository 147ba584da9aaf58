-- Cities listed on two or more lookup rows.
SELECT city, count(*) AS rows, count(DISTINCT state) AS states, bool_or(state IS NULL) AS has_null_state
FROM city_states
WHERE city IS NOT NULL
GROUP BY city
HAVING count(*) >= 2
