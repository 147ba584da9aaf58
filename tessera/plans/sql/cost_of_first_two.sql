-- LIBSVM lines: skipped (blank or #), valid points with dense features, or malformed.
WITH lines AS (SELECT line_id, line, trim(line, ' ') AS t FROM point_lines),
tokens AS (
    SELECT line_id, line, t, regexp_split_to_array(t, ' +') AS toks FROM lines
),
parts AS (
    SELECT line_id, line, t, toks[1] AS label_text, toks[2:] AS pairs,
           list_transform(toks[2:], lambda p: TRY_CAST(split_part(p, ':', 1) AS INTEGER)) AS idx,
           list_transform(toks[2:], lambda p: TRY_CAST(substr(p, strpos(p, ':') + 1) AS DOUBLE)) AS vals
    FROM tokens
),
classified AS (
    SELECT line_id, line, idx, vals, TRY_CAST(label_text AS DOUBLE) AS label,
        CASE
            WHEN t = '' OR starts_with(t, '#') THEN 'skipped'
            WHEN regexp_full_match(label_text, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(label_text AS DOUBLE))
                 AND coalesce(list_bool_and(list_transform(pairs, lambda p: regexp_full_match(p, '[0-9]+:[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'))), true)
                 AND coalesce(list_bool_and(list_transform(idx, lambda i: i IS NOT NULL AND i > 0)), true)
                 AND coalesce(list_bool_and(list_transform(range(2, len(idx) + 1), lambda j: idx[j] > idx[j - 1])), true)
                 AND coalesce(list_bool_and(list_transform(vals, lambda v: v IS NOT NULL AND isfinite(v))), true)
            THEN 'point'
            ELSE 'rejected'
        END AS kind
    FROM parts
),
dim AS (SELECT coalesce(max(list_max(idx)), 0) AS d FROM classified WHERE kind = 'point'),
points AS (
    SELECT line_id, label,
           list_transform(range(1, (SELECT d FROM dim) + 1),
                          lambda i: coalesce(vals[list_position(idx, i)], CAST(0.0 AS DOUBLE))) AS features
    FROM classified WHERE kind = 'point'
),
centres AS (
    SELECT CAST(row_number() OVER (ORDER BY line_id) - 1 AS INTEGER) AS c, features AS centre
    FROM points ORDER BY line_id LIMIT 2
),
distances AS (
    SELECT p.line_id, p.label, p.features, k.c,
           list_sum(list_transform(range(1, len(p.features) + 1),
                                   lambda i: (p.features[i] - k.centre[i]) * (p.features[i] - k.centre[i]))) AS distance
    FROM points p CROSS JOIN centres k
),
nearest AS (
    SELECT line_id, label, features, c AS prediction, distance
    FROM (SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY distance, c) AS rn FROM distances)
    WHERE rn = 1
)
SELECT 2 AS k, coalesce(sum(distance), 0.0) AS cost FROM nearest
