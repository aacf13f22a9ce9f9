SELECT player_id, game_id AS last_game_id, game_date AS last_game_date,
    avg(pts) OVER last_3 AS pts_last_3,
    avg(pts) OVER last_5 AS pts_last_5,
    avg(pts) OVER last_10 AS pts_last_10,
    avg(reb) OVER last_3 AS reb_last_3,
    avg(reb) OVER last_5 AS reb_last_5,
    avg(reb) OVER last_10 AS reb_last_10,
    avg(ast) OVER last_3 AS ast_last_3,
    avg(ast) OVER last_5 AS ast_last_5,
    avg(ast) OVER last_10 AS ast_last_10,
    avg(minutes) OVER last_3 AS minutes_last_3,
    avg(minutes) OVER last_5 AS minutes_last_5,
    avg(minutes) OVER last_10 AS minutes_last_10
FROM {{parts/games}}
WINDOW career AS (PARTITION BY player_id ORDER BY game_date, game_id),
    last_3 AS (career ROWS 2 PRECEDING),
    last_5 AS (career ROWS 4 PRECEDING),
    last_10 AS (career ROWS 9 PRECEDING)
QUALIFY lead(game_id) OVER career IS NULL
