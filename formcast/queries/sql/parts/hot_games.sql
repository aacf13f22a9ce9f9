-- Each game's value of each target, and whether the game before it was unusually good.
SELECT target, x,
    coalesce(lag(x) OVER career - avg(x) OVER past - stddev_samp(x) OVER past > 1e-9, false)
        AS after_hot_game
FROM (
    SELECT *, unnest(['pts', 'reb', 'ast']) AS target, unnest([pts, reb, ast])::DOUBLE AS x
    FROM {{parts/games}}
)
WINDOW career AS (PARTITION BY player_id, target ORDER BY game_date, game_id),
    past AS (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
