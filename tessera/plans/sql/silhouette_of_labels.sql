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
members AS (SELECT label AS cluster, features FROM points),
sizes AS (SELECT cluster, count(*) AS n, avg(list_sum(list_transform(features, lambda v: v * v))) AS mean_sq
          FROM members GROUP BY cluster),
dims AS (SELECT cluster, i, avg(features[i]) AS mu
         FROM members, range(1, (SELECT d FROM dim) + 1) r(i) GROUP BY cluster, i),
centroids AS (SELECT cluster, list(mu ORDER BY i) AS mu FROM dims GROUP BY cluster),
scored AS (
    SELECT m.cluster AS own, s.cluster, s.n,
           list_sum(list_transform(m.features, lambda v: v * v)) + s.mean_sq
             - 2 * list_sum(list_transform(range(1, len(m.features) + 1), lambda i: m.features[i] * c.mu[i])) AS mean_d,
           m.rowid AS point
    FROM (SELECT row_number() OVER () AS rowid, * FROM members) m
    CROSS JOIN sizes s JOIN centroids c ON c.cluster = s.cluster
),
per_point AS (
    SELECT point,
           max(CASE WHEN cluster = own THEN n END) AS n_own,
           max(CASE WHEN cluster = own AND n > 1 THEN mean_d * n / (n - 1) END) AS a,
           min(CASE WHEN cluster <> own THEN mean_d END) AS b
    FROM scored GROUP BY point
)
SELECT avg(CASE WHEN n_own <= 1 OR greatest(a, b) = 0 THEN 0.0 ELSE (b - a) / greatest(a, b) END) AS silhouette
FROM per_point
HAVING (SELECT count(*) FROM sizes) >= 2
