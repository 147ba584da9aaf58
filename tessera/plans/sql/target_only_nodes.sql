-- Out-link tokens that never start a line, with their occurrences.
WITH adj AS (
    SELECT string_split(line, ' ')[1] AS node, string_split(line, ' ')[2:] AS links FROM link_lines
),
tokens AS (SELECT unnest(links) AS node FROM adj)
SELECT node, count(*) AS in_links
FROM tokens
WHERE node NOT IN (SELECT node FROM adj)
GROUP BY node
