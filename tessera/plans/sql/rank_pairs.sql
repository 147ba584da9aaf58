-- Each adjacency row paired with each start rank entry of its node.
WITH adj AS (
    SELECT string_split(line, ' ')[1] AS node, string_split(line, ' ')[2:] AS links FROM link_lines
),
entries AS (SELECT node, CAST(1.0 AS DOUBLE) / (SELECT count(*) FROM link_lines) AS rank FROM adj)
SELECT a.node, a.links AS out_links, e.rank FROM adj a JOIN entries e ON a.node = e.node
