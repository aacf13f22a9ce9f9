SELECT player_id, game_id, game_date,
    count(*) FILTER (at_home) OVER past AS home_games,
    count(*) FILTER (NOT at_home) OVER past AS away_games,
    avg(pts) FILTER (at_home) OVER past - avg(pts) FILTER (NOT at_home) OVER past
        AS pts_home_advantage,
    avg(reb) FILTER (at_home) OVER past - avg(reb) FILTER (NOT at_home) OVER past
        AS reb_home_advantage,
    avg(ast) FILTER (at_home) OVER past - avg(ast) FILTER (NOT at_home) OVER past
        AS ast_home_advantage
FROM {{parts/games}}
WINDOW past AS (PARTITION BY player_id ORDER BY game_date, game_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
