-- Post rows per raw geo value.
SELECT geo, count(*) AS count FROM tweets GROUP BY geo
