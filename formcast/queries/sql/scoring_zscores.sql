SELECT player_id, game_id, game_date, player_name, matchup, pts,
    avg(pts) OVER career AS pts_mean, stddev_samp(pts) OVER career AS pts_std,
    (pts - pts_mean) / nullif(pts_std, 0) AS z_score
FROM (SELECT DISTINCT * FROM {{parts/typed_logs}})
WINDOW career AS (PARTITION BY player_id)
