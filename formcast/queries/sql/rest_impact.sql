WITH games AS (
    SELECT *,
        game_date - lag(game_date) OVER (PARTITION BY player_id ORDER BY game_date, game_id) AS rest
    FROM {{parts/games}}
)
SELECT CASE WHEN rest <= 1 THEN '0-1 days' WHEN rest >= 4 THEN '4+ days' ELSE rest || ' days' END
        AS rest_group,
    count(*) AS n, avg(pts) AS mean_pts, avg(reb) AS mean_reb, avg(ast) AS mean_ast,
    avg(minutes) AS mean_minutes, avg(fg_pct) AS mean_fg_pct
FROM games
WHERE rest <= 100
GROUP BY rest_group
