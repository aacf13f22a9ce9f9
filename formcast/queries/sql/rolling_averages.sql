SELECT player_id, game_id, game_date,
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
    avg(minutes) OVER last_10 AS minutes_last_10,
    avg(fga) OVER last_3 AS fga_last_3,
    avg(fga) OVER last_5 AS fga_last_5,
    avg(fga) OVER last_10 AS fga_last_10,
    avg(fta) OVER last_3 AS fta_last_3,
    avg(fta) OVER last_5 AS fta_last_5,
    avg(fta) OVER last_10 AS fta_last_10,
    avg(tov) OVER last_3 AS tov_last_3,
    avg(tov) OVER last_5 AS tov_last_5,
    avg(tov) OVER last_10 AS tov_last_10,
    avg(fg_pct) OVER last_5 AS fg_pct_last_5,
    avg(fg_pct) OVER last_10 AS fg_pct_last_10,
    avg(fg3_pct) OVER last_5 AS fg3_pct_last_5,
    avg(fg3_pct) OVER last_10 AS fg3_pct_last_10,
    avg(ft_pct) OVER last_5 AS ft_pct_last_5,
    avg(ft_pct) OVER last_10 AS ft_pct_last_10
FROM {{parts/games}}
WINDOW career AS (PARTITION BY player_id ORDER BY game_date, game_id),
    last_3 AS (career ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
    last_5 AS (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
    last_10 AS (career ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
