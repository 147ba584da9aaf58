-- Lines, out-link tokens and in-link occurrences of every id in the text.
WITH adj AS (
    SELECT string_split(line, ' ')[1] AS node, string_split(line, ' ')[2:] AS links FROM link_lines
),
facts AS (
    SELECT node, 1 AS lines, len(links) AS out_degree, 0 AS in_degree FROM adj
    UNION ALL
    SELECT unnest(links) AS node, 0, 0, 1 FROM adj
)
SELECT node, CAST(sum(lines) AS BIGINT) AS lines, CAST(sum(out_degree) AS BIGINT) AS out_degree,
       CAST(sum(in_degree) AS BIGINT) AS in_degree
FROM facts
GROUP BY node
