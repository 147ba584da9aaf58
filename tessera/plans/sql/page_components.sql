WITH RECURSIVE lines AS (
    SELECT string_split(line, ' ') AS tokens FROM link_lines
),
pages AS (SELECT DISTINCT unnest(tokens) AS node FROM lines),
links AS (
    SELECT DISTINCT tokens[1] AS a, unnest(tokens[2:]) AS b FROM lines
),
ways AS (
    SELECT a, b FROM links WHERE a <> '' AND b <> ''
    UNION SELECT b, a FROM links WHERE a <> '' AND b <> ''
    UNION SELECT node, node FROM pages WHERE node <> ''
),
reached(node, component) USING KEY (node) AS (
    SELECT node, node FROM pages WHERE node <> ''
    UNION
    SELECT w.b, min(r.component)
    FROM reached r JOIN ways w ON w.a = r.node JOIN recurring.reached old ON old.node = w.b
    WHERE r.component < old.component
    GROUP BY w.b
)
SELECT node, component, count(*) OVER (PARTITION BY component) AS size FROM reached
