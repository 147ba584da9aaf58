-- One row per out-link token with its 1-based position and the line's degree.
WITH adj AS (
    SELECT line_id, string_split(line, ' ')[1] AS src, string_split(line, ' ')[2:] AS links FROM link_lines
),
spread AS (SELECT line_id, src, links, unnest(range(1, len(links) + 1)) AS position FROM adj)
SELECT line_id, CAST(position AS INTEGER) AS position, src, links[position] AS dst,
       CAST(len(links) AS INTEGER) AS out_degree
FROM spread
