WITH shooting AS (
    SELECT player_id, game_id, coalesce(COLUMNS('_last_(5|10)$'), 0)
    FROM {{parts/games}} LEFT JOIN {{trailing_shot_profile}} USING (player_id, game_id, game_date)
)
SELECT player_id, player_name, game_id, games.game_date, season_id,
    rolling.* EXCLUDE (player_id, game_id, game_date),
    context.* EXCLUDE (player_id, game_id, game_date),
    days_into_season, days_norm, days_norm_sq,
    roles.* EXCLUDE (player_id, game_id, game_date, min_role),
    phase_early, phase_peak, phase_late,
    trends.* EXCLUDE (player_id, game_id, game_date),
    form.* EXCLUDE (player_id, game_id, game_date),
    shooting.* EXCLUDE (player_id, game_id),
    if(rest_days > 10 OR minutes < 5, 0, 1) AS include_in_training,
    if(rest_days > 10, 1, 0) AS extreme_rest,
    if(minutes < 5, 1, 0) AS low_minutes,
    min_role, season_phase, pts, reb, ast
FROM {{parts/games}} AS games
JOIN {{rolling_averages}} AS rolling USING (player_id, game_id)
JOIN {{game_context_features}} AS context USING (player_id, game_id)
JOIN {{season_calendar_features}} AS calendar USING (player_id, game_id)
JOIN {{player_role_features}} AS roles USING (player_id, game_id)
JOIN {{trend_features}} AS trends USING (player_id, game_id)
JOIN {{season_form_features}} AS form USING (player_id, game_id)
JOIN shooting USING (player_id, game_id)
WHERE season_game_num > 3
