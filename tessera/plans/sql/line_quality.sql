-- One row of defect counts for the adjacency text.
WITH adj AS (
    SELECT line, string_split(line, ' ')[1] AS node, string_split(line, ' ')[2:] AS links FROM link_lines
),
per_node AS (SELECT node, count(*) AS lines FROM adj GROUP BY node)
SELECT
    count(*) AS lines,
    count(*) FILTER (WHERE line = '') AS blank_lines,
    count(*) FILTER (WHERE len(links) = 0) AS lines_without_links,
    count(*) - count(DISTINCT line) AS repeated_lines,
    (SELECT count(*) FROM per_node WHERE lines >= 2) AS repeated_source_nodes,
    CAST(sum(len(list_filter(links, lambda t: t = ''))) AS BIGINT) AS empty_links,
    CAST(sum(len(list_filter(links, lambda t: t = node))) AS BIGINT) AS self_links,
    count(*) FILTER (WHERE contains(line, chr(9))) AS lines_with_tab,
    count(*) FILTER (WHERE contains(line, chr(13))) AS lines_with_cr
FROM adj
