SELECT player_id, game_id, count(*) AS n_shots,
    coalesce(sum(shot_attempted_flag) FILTER (zone = 'restricted_area'), 0)::BIGINT
        AS restricted_area_fga,
    coalesce(sum(shot_attempted_flag) FILTER (zone = 'paint'), 0)::BIGINT AS paint_fga,
    coalesce(sum(shot_attempted_flag) FILTER (zone = 'midrange'), 0)::BIGINT AS midrange_fga,
    coalesce(sum(shot_attempted_flag) FILTER (zone = 'three_pt'), 0)::BIGINT AS three_pt_fga,
    coalesce(sum(shot_attempted_flag) FILTER (zone = 'other'), 0)::BIGINT AS other_fga,
    coalesce(sum(shot_made_flag) FILTER (zone = 'restricted_area'), 0)::BIGINT
        AS restricted_area_fgm,
    coalesce(sum(shot_made_flag) FILTER (zone = 'paint'), 0)::BIGINT AS paint_fgm,
    coalesce(sum(shot_made_flag) FILTER (zone = 'midrange'), 0)::BIGINT AS midrange_fgm,
    coalesce(sum(shot_made_flag) FILTER (zone = 'three_pt'), 0)::BIGINT AS three_pt_fgm,
    coalesce(sum(shot_made_flag) FILTER (zone = 'other'), 0)::BIGINT AS other_fgm
FROM (
    SELECT DISTINCT player_id, game_id, game_event_id, shot_zone_basic, zone,
        shot_attempted_flag, shot_made_flag
    FROM {{parts/typed_shots}}
)
GROUP BY player_id, game_id
