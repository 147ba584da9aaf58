-- The ten listed cities with the most post rows.
WITH cities AS (SELECT DISTINCT city FROM city_states WHERE city IS NOT NULL),
per_city AS (
    SELECT c.city, count(*) AS posts FROM tweets t JOIN cities c ON t.geo = c.city GROUP BY c.city
)
SELECT CAST(row_number() OVER (ORDER BY posts DESC, city) AS INTEGER) AS position, city, posts
FROM per_city
ORDER BY posts DESC, city
LIMIT 10
