WITH games AS {{parts/scored_tests}}, quantiles AS (
    SELECT target,
        unnest(quantile_cont(actual, [0, 0.2, 0.4, 0.6, 0.8, 1]))
            AS edge
    FROM games
    GROUP BY target
), edges AS (
    SELECT * FROM quantiles
    QUALIFY coalesce(edge - lag(edge) OVER (PARTITION BY target ORDER BY edge) > 1e-9, true)
), bins AS (
    SELECT target, row_number() OVER rising::INT AS bin, edge AS bin_lo,
        coalesce(lead(edge) OVER rising, edge) AS bin_hi
    FROM edges
    WINDOW rising AS (PARTITION BY target ORDER BY edge)
)
SELECT target, bin, bin_lo, bin_hi, count(*) AS n,
    avg(abs_error) AS mae, stddev_samp(abs_error) AS abs_error_std,
    avg(actual) AS mean_actual, avg(predicted) AS mean_predicted
FROM games JOIN bins USING (target)
WHERE (actual > bin_lo + 1e-9 OR bin = 1) AND actual <= bin_hi + 1e-9
GROUP BY ALL
