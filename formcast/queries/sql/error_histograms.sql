WITH figures AS (
    SELECT target, unnest(['signed', 'absolute']) AS kind, unnest([error, abs_error]) AS x
    FROM {{parts/scored_tests}}
), ranges AS (
    SELECT target, kind, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS lo,
        (max(x) + margin - lo) / 50 AS width
    FROM figures
    GROUP BY target, kind
), bins AS (
    SELECT *, lo + (bin - 1) * width AS bin_lo, lo + bin * width AS bin_hi
    FROM (SELECT *, unnest(generate_series(1, 50))::INT AS bin FROM ranges)
)
SELECT target, kind, bin, bin_lo, bin_hi,
    count(*) FILTER (x >= bin_lo - 1e-9 AND (x < bin_hi - 1e-9 OR bin = 50)) AS n
FROM bins JOIN figures USING (target, kind)
GROUP BY ALL
