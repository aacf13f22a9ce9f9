SELECT ((month(game_date) + 2) % 12 + 1)::INT AS season_month,
    strftime(game_date, '%b') AS month_name, count(*) AS n,
    avg(pts) AS mean_pts, avg(reb) AS mean_reb, avg(ast) AS mean_ast, avg(minutes) AS mean_minutes
FROM {{parts/typed_logs}}
WHERE month(game_date) NOT BETWEEN 5 AND 9
GROUP BY ALL
