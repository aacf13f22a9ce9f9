SELECT response_id, player_id, player_name, season,
    txt['game_id'] AS game_id, whole['game_event_id'] AS game_event_id,
    CASE WHEN regexp_full_match(txt['game_date'], '\d{8}')
         THEN try_strptime(txt['game_date'], '%Y%m%d')::DATE END AS game_date,
    txt['team_name'] AS team_name, whole['period'] AS period,
    whole['minutes_remaining'] AS minutes_remaining,
    whole['seconds_remaining'] AS seconds_remaining,
    txt['event_type'] AS event_type, txt['shot_zone_basic'] AS shot_zone_basic,
    txt['shot_zone_area'] AS shot_zone_area, txt['shot_zone_range'] AS shot_zone_range,
    whole['shot_distance'] AS shot_distance, whole['loc_x'] AS loc_x, whole['loc_y'] AS loc_y,
    whole['shot_attempted_flag'] AS shot_attempted_flag,
    whole['shot_made_flag'] AS shot_made_flag
FROM {{parts/answer_rows}}
WHERE endpoint = 'shot_chart' AND txt['game_id'] IS NOT NULL
