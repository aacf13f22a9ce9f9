SELECT target, count(*) AS n, avg(error) AS bias, stddev_pop(error) AS error_std,
    avg(abs_error) AS mae, sqrt(avg(error ** 2)) AS rmse,
    quantile_cont(abs_error, 0.5) AS p50, quantile_cont(abs_error, 0.9) AS p90,
    quantile_cont(abs_error, 0.95) AS p95, max(abs_error) AS max_abs_error
FROM {{parts/scored_tests}}
GROUP BY target
