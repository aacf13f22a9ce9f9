WITH history AS (
    SELECT player_id, game_id, game_date,
        lag(pts) OVER career AS prev_pts, lag(pts, 2) OVER career AS pts_before,
        avg(pts) OVER past AS pts_mean, stddev_samp(pts) OVER past AS pts_std
    FROM {{parts/games}}
    WINDOW career AS (PARTITION BY player_id ORDER BY game_date, game_id),
        past AS (career ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE (pts_before),
    coalesce(prev_pts > pts_mean + pts_std + 1e-9, false) AS after_hot_game,
    coalesce(after_hot_game AND pts_before > pts_mean + pts_std + 1e-9, false) AS hot_streak,
    coalesce(prev_pts < pts_mean - pts_std - 1e-9 AND pts_before < pts_mean - pts_std - 1e-9, false)
        AS cold_streak,
    pts_mean / nullif(pts_std, 0) AS consistency
FROM history
