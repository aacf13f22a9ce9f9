WITH figures AS (SELECT * FROM {{parts/hot_games}} WHERE x IS NOT NULL), ranges AS (
    SELECT target, after_hot_game, if(min(x) = max(x), 0.5, 0) AS margin, min(x) - margin AS lo,
        (max(x) + margin - lo) / 30 AS width
    FROM figures
    GROUP BY target, after_hot_game
), bins AS (
    SELECT *, lo + (bin - 1) * width AS bin_lo, lo + bin * width AS bin_hi
    FROM (SELECT *, unnest(generate_series(1, 30))::INT AS bin FROM ranges)
)
SELECT target, after_hot_game, bin, bin_lo, bin_hi,
    count(*) FILTER (x >= bin_lo - 1e-9 AND (x < bin_hi - 1e-9 OR bin = 30)) AS n
FROM bins JOIN figures USING (target, after_hot_game)
GROUP BY ALL
