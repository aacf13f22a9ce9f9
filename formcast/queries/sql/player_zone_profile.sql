SELECT player_id,
    (SELECT min(player_name) FROM game_logs WHERE game_logs.player_id = shots.player_id)
        AS player_name,
    count(*) AS n_shots,
    100 * avg((shot_zone_basic = 'Restricted Area')::INT) AS restricted_pct,
    100 * avg((shot_zone_basic = 'Mid-Range')::INT) AS midrange_pct,
    100 * avg((shot_zone_basic = 'Above the Break 3')::INT) AS above_break_pct
FROM shots
WHERE shot_zone_basic IS NOT NULL
GROUP BY player_id
