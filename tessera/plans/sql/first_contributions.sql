-- Round one's fan-out: rank * 0.85 / k to each token of each (row, entry) pair.
WITH adj AS (
    SELECT string_split(line, ' ')[1] AS node, string_split(line, ' ')[2:] AS links FROM link_lines
),
entries AS (SELECT node, CAST(1.0 AS DOUBLE) / (SELECT count(*) FROM link_lines) AS rank FROM adj),
pairs AS (SELECT a.links, e.rank FROM adj a JOIN entries e ON a.node = e.node WHERE len(a.links) > 0)
SELECT unnest(links) AS node, rank * CAST(0.85 AS DOUBLE) / len(links) AS contribution FROM pairs
