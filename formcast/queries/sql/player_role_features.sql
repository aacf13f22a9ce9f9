WITH recent AS (
    SELECT *, coalesce(avg(minutes) OVER (PARTITION BY player_id ORDER BY game_date, game_id
        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 0) AS recent_min_avg
    FROM {{parts/games}}
)
SELECT player_id, game_id, game_date,
    CASE WHEN recent_min_avg > 48 THEN NULL WHEN recent_min_avg > 30 THEN 'Star'
         WHEN recent_min_avg > 20 THEN 'Starter' WHEN recent_min_avg > 10 THEN 'Rotation'
         WHEN recent_min_avg >= 0 THEN 'Bench' END AS min_role,
    recent_min_avg,
    if(min_role = 'Bench', 1, 0) AS role_bench, if(min_role = 'Rotation', 1, 0) AS role_rotation,
    if(min_role = 'Starter', 1, 0) AS role_starter, if(min_role = 'Star', 1, 0) AS role_star
FROM recent
