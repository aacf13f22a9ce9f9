SELECT target, count(*) AS n, avg(actual) AS mean_actual, avg(predicted) AS mean_predicted,
    avg(error) AS bias, 100 * bias / nullif(mean_actual, 0) AS bias_pct,
    CASE WHEN round(bias, 9) >= 0.1 THEN 'over-predicting'
         WHEN round(bias, 9) <= -0.1 THEN 'under-predicting'
         ELSE 'unbiased' END AS verdict,
    count(*) FILTER (predicted < -10 OR predicted > 100) AS out_of_range,
    out_of_range = 0 AND mean_predicted > 0 AND mean_predicted < 50 AS range_passed
FROM {{parts/scored_tests}}
GROUP BY target
