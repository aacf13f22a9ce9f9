SELECT target, minutes_group, count(*) AS n, avg(x) AS mean_value, stddev_samp(x) AS std_value,
    if(mean_value > 0, std_value / mean_value, 0) AS cv
FROM {{parts/target_values}}
WHERE minutes_group IS NOT NULL
GROUP BY target, minutes_group
