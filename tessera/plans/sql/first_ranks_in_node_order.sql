-- The first 20 ranks after round 30 in node order.
WITH RECURSIVE
adj AS (SELECT string_split(line, ' ')[1] AS node, string_split(line, ' ')[2:] AS links FROM link_lines),
total AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM link_lines),
edges AS (SELECT node AS src, unnest(links) AS dst, len(links) AS k FROM adj WHERE len(links) > 0),
ranks(iteration, node, inflow, rank) AS (
    SELECT 0, node, CAST(NULL AS DOUBLE), 1.0 / (SELECT n FROM total) FROM adj
    UNION ALL
    SELECT r.iteration + 1, e.dst, sum(r.rank * CAST(0.85 AS DOUBLE) / e.k),
           sum(r.rank * CAST(0.85 AS DOUBLE) / e.k) + CAST(0.15 AS DOUBLE) / (SELECT n FROM total)
    FROM ranks r JOIN edges e ON e.src = r.node
    WHERE r.iteration < 30
    GROUP BY r.iteration, e.dst
)
SELECT CAST(row_number() OVER (ORDER BY node) AS INTEGER) AS position, node, rank
FROM ranks WHERE iteration = 30 ORDER BY node LIMIT 20
