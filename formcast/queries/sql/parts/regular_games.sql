-- Games past the opening of the season, with normal rest and playing time, and their context.
SELECT *,
    (game_date - lag(game_date) OVER career)::INT AS rest_days,
    avg(pts) OVER last_5 AS pts_last_5,
    avg(reb) OVER last_5 AS reb_last_5,
    avg(ast) OVER last_5 AS ast_last_5,
    coalesce(avg(minutes) OVER last_5, 0) AS recent_min_avg,
    CASE WHEN game_date < DATE '2023-04-01' THEN 'train'
         WHEN game_date < DATE '2024-01-01' THEN 'val'
         ELSE 'test' END AS split
FROM {{parts/games}}
WINDOW career AS (PARTITION BY player_id ORDER BY game_date, game_id),
    last_5 AS (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
QUALIFY row_number() OVER (PARTITION BY player_id, season_id ORDER BY game_date, game_id) > 3
    AND rest_days <= 10
    AND coalesce(minutes >= 5, true)
