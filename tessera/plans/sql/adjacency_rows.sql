-- One adjacency row per line: the first space-separated token and the rest.
SELECT line_id, string_split(line, ' ')[1] AS node, string_split(line, ' ')[2:] AS out_links
FROM link_lines
