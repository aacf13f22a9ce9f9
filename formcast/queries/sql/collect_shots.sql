SELECT player_id, game_id, game_event_id, season, game_date, collected.player_name,
    team_id, team_name, grid_type, period, minutes_remaining, seconds_remaining, event_type,
    shot_zone_basic, shot_zone_area, shot_zone_range, shot_distance, loc_x, loc_y,
    shot_attempted_flag, shot_made_flag
FROM {{parts/typed_shots}} AS attempts
JOIN (SELECT DISTINCT player_id, player_name FROM {{collect_game_logs}}) AS collected
    USING (player_id)
WHERE season IN ('2019-20', '2020-21', '2021-22', '2022-23', '2023-24')
