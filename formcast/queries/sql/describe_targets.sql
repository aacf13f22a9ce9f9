WITH measured AS (
    SELECT unnest(['pts', 'reb', 'ast']) AS measure, unnest([pts, reb, ast])::DOUBLE AS x
    FROM game_logs
    UNION ALL SELECT 'shot_distance', shot_distance FROM shots
)
SELECT measure, count(x) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value,
    min(x) AS min_value, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2,
    quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM measured
GROUP BY measure
