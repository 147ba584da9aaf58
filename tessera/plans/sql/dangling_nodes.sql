-- Nodes none of whose lines has an out-link token.
WITH adj AS (
    SELECT string_split(line, ' ')[1] AS node, string_split(line, ' ')[2:] AS links FROM link_lines
)
SELECT node, count(*) AS lines FROM adj GROUP BY node HAVING sum(len(links)) = 0
