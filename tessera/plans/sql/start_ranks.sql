-- Every adjacency row with the start rank 1/N.
SELECT line_id, string_split(line, ' ')[1] AS node,
       CAST(1.0 AS DOUBLE) / (SELECT count(*) FROM link_lines) AS rank
FROM link_lines
