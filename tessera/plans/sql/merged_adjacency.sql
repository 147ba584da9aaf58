-- One row per node with a line: its lines and the sorted tokens of all of them.
WITH adj AS (
    SELECT string_split(line, ' ')[1] AS node, string_split(line, ' ')[2:] AS links FROM link_lines
)
SELECT node, count(*) AS lines, list_sort(flatten(list(links))) AS out_links
FROM adj
GROUP BY node
