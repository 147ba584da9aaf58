-- N: the number of adjacency lines.
SELECT count(*) AS n FROM link_lines
