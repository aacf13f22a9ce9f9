WITH scores AS (
    SELECT z_score AS x FROM {{scoring_zscores}} WHERE z_score IS NOT NULL
), bins AS (
    SELECT bin, lo + (bin - 1) * width AS bin_lo, lo + bin * width AS bin_hi
    FROM (
        SELECT min(x) AS lo, (max(x) - min(x)) / 50 AS width,
            unnest(generate_series(1, 50))::INT AS bin
        FROM scores
        HAVING count(*) > 0
    )
)
SELECT *,
    (SELECT count(*) FROM scores WHERE x >= bin_lo - 1e-9 AND (x < bin_hi - 1e-9 OR bin = 50)) AS n
FROM bins
