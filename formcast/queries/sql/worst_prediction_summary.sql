SELECT target, count(*) AS n, avg(actual) AS mean_actual, avg(predicted) AS mean_predicted,
    avg(abs(error)) AS mean_abs_error, avg(recent_min_avg) AS mean_recent_minutes,
    avg(rest_days) AS mean_rest_days, sum(is_home)::BIGINT AS home_games
FROM {{worst_predictions}}
GROUP BY target
