SELECT target,
    row_number() OVER (
        PARTITION BY target ORDER BY round(abs_error, 9) DESC, player_id, game_id)::INT AS rank,
    player_id, player_name, game_id, game_date, actual, predicted, error,
    100 * error / nullif(actual, 0) AS error_pct, recent_min_avg, at_home::INT AS is_home, rest_days
FROM {{parts/scored_tests}}
QUALIFY rank <= 20
