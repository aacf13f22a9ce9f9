SELECT player_id, game_id, target, game_date, split, actual, predicted, error, abs_error
FROM {{parts/scored_games}}
