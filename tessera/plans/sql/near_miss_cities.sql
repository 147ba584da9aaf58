-- Post city values with no exact lookup match that equal a listed city after
-- trimming spaces and folding case, with the post rows carrying them.
WITH listed AS (SELECT DISTINCT city FROM city_states WHERE city IS NOT NULL),
per_value AS (SELECT geo, count(*) AS rows FROM tweets WHERE geo IS NOT NULL GROUP BY geo),
missed AS (SELECT * FROM per_value p WHERE NOT EXISTS (SELECT 1 FROM listed l WHERE l.city = p.geo))
SELECT m.geo, l.city, m.rows
FROM missed m JOIN listed l ON lower(trim(m.geo, ' ')) = lower(trim(l.city, ' '))
