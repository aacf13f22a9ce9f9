SELECT target,
    count(x) FILTER (after_hot_game) AS hot_n, count(x) FILTER (NOT after_hot_game) AS normal_n,
    avg(x) FILTER (after_hot_game) AS hot_mean, avg(x) FILTER (NOT after_hot_game) AS normal_mean,
    hot_mean - normal_mean AS difference,
    100 * difference / nullif(normal_mean, 0) AS difference_pct
FROM {{parts/hot_games}}
GROUP BY target
