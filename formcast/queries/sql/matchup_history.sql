SELECT player_id, game_id, game_date, opponent, count(*) OVER past AS prior_meetings,
    avg(pts) OVER past AS pts_vs_opponent_avg,
    avg(reb) OVER past AS reb_vs_opponent_avg,
    avg(ast) OVER past AS ast_vs_opponent_avg,
    avg(pts) OVER last_3 AS pts_vs_opponent_last_3,
    avg(reb) OVER last_3 AS reb_vs_opponent_last_3,
    avg(ast) OVER last_3 AS ast_vs_opponent_last_3
FROM {{parts/games}}
WINDOW meetings AS (PARTITION BY player_id, opponent, if(opponent IS NULL, game_id, '')
        ORDER BY game_date, game_id),
    past AS (meetings ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    last_3 AS (meetings ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING)
