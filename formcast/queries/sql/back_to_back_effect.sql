WITH figures AS (
    SELECT back_to_back = 1 AS tired,
        unnest(['pts', 'reb', 'ast', 'minutes', 'fg_pct']) AS stat,
        unnest([pts, reb, ast, minutes, fg_pct]) AS x
    FROM {{parts/games}} JOIN {{game_context_features}} USING (player_id, game_id)
)
SELECT stat,
    count(x) FILTER (NOT tired) AS normal_n, avg(x) FILTER (NOT tired) AS normal_mean,
    stddev_samp(x) FILTER (NOT tired) AS normal_std,
    count(x) FILTER (tired) AS b2b_n, avg(x) FILTER (tired) AS b2b_mean,
    stddev_samp(x) FILTER (tired) AS b2b_std,
    100 * (b2b_mean - normal_mean) / nullif(normal_mean, 0) AS change_pct
FROM figures
GROUP BY stat
