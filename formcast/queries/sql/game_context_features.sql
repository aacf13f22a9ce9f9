WITH games AS (
    SELECT *,
        coalesce(game_date - lag(game_date) OVER (
            PARTITION BY player_id ORDER BY game_date, game_id), 7)::INT AS rest_days,
        row_number() OVER (
            PARTITION BY player_id, season_id ORDER BY game_date, game_id)::INT AS season_game_num
    FROM {{parts/games}}
)
SELECT player_id, game_id, game_date, at_home::INT AS is_home, rest_days,
    least(rest_days, 7) AS rest_days_capped, (rest_days <= 1)::INT AS back_to_back,
    (season_game_num <= 3)::INT AS is_season_opener,
    coalesce(avg(rest_days) OVER (PARTITION BY player_id ORDER BY game_date, game_id
        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 7) AS avg_rest_last_5,
    season_game_num
FROM games
