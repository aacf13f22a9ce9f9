SELECT count(*) AS total_games, count(DISTINCT player_id) AS total_players,
    min(game_date) AS first_date, max(game_date) AS last_date, 81 AS total_features,
    count(*) FILTER (extreme_rest = 1) AS extreme_rest_games,
    count(*) FILTER (low_minutes = 1) AS low_minute_games,
    count(*) FILTER (include_in_training = 1) AS clean_training_games,
    count(*) - count(charted) AS games_without_shots,
    100 * extreme_rest_games / nullif(total_games, 0) AS extreme_rest_pct,
    100 * low_minute_games / nullif(total_games, 0) AS low_minute_pct,
    100 * clean_training_games / nullif(total_games, 0) AS clean_training_pct
FROM {{build_features}}
LEFT JOIN (SELECT DISTINCT player_id, game_id, game_date, 1 AS charted FROM {{parts/typed_shots}})
    USING (player_id, game_id, game_date)
