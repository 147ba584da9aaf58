-- The first 20 lookup rows by city, then state, nulls first.
SELECT CAST(row_number() OVER (ORDER BY city NULLS FIRST, state NULLS FIRST) AS INTEGER) AS position, city, state
FROM city_states
ORDER BY city NULLS FIRST, state NULLS FIRST
LIMIT 20
