SELECT split, target, count(*) AS n, avg(abs_error) AS mae, sqrt(avg(error ** 2)) AS rmse,
    1 - avg(error ** 2) / nullif(var_pop(actual), 0) AS r2
FROM {{parts/scored_games}}
GROUP BY split, target
