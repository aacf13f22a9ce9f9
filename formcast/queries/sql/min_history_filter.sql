SELECT player_id, game_id, game_date, season_id, pts, reb, ast,
    count(*) OVER (PARTITION BY player_id) AS player_games,
    row_number() OVER (PARTITION BY player_id ORDER BY game_date, game_id) AS game_num
FROM {{parts/games}}
QUALIFY player_games >= 10
