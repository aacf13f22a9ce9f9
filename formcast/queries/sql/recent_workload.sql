SELECT player_id, game_id, game_date,
    count(*) OVER (PARTITION BY player_id ORDER BY game_date
        RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS games_last_7_days
FROM {{parts/games}}
