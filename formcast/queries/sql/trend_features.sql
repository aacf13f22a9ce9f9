WITH games AS (
    SELECT *, row_number() OVER (PARTITION BY player_id ORDER BY game_date, game_id) AS place
    FROM {{parts/games}}
), measured AS (
    SELECT player_id, game_id, game_date,
        regr_slope(pts, place) OVER last_5 AS pts_trend,
        regr_slope(reb, place) OVER last_5 AS reb_trend,
        regr_slope(ast, place) OVER last_5 AS ast_trend,
        regr_slope(minutes, place) OVER last_5 AS minutes_trend,
        stddev_samp(pts) OVER last_5 AS pts_volatility,
        stddev_samp(reb) OVER last_5 AS reb_volatility,
        stddev_samp(ast) OVER last_5 AS ast_volatility
    FROM games
    WINDOW last_5 AS (
        PARTITION BY player_id ORDER BY place ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
)
SELECT player_id, game_id, game_date,
    coalesce(nullif(COLUMNS('_(trend|volatility)$'), 'NaN'::DOUBLE), 0)
FROM measured
