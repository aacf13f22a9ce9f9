SELECT player_id, game_id, game_date, zone,
    sum(coalesce(shot_attempted_flag, 0))::BIGINT AS fga,
    sum(coalesce(shot_made_flag, 0))::BIGINT AS fgm
FROM {{parts/typed_shots}}
WHERE game_date IS NOT NULL
GROUP BY ALL
