SELECT column_name, total - filled AS n_null, 100 * n_null / nullif(total, 0) AS null_pct,
    avg(100 * (total - filled) / nullif(total, 0)) OVER () AS mean_null_pct
FROM (
    UNPIVOT (
        SELECT count(*) AS total, count(COLUMNS(* EXCLUDE (
            player_id, player_name, game_id, game_date, season_id,
            include_in_training, extreme_rest, low_minutes, min_role, season_phase)))
        FROM {{build_features}}
    ) ON COLUMNS(* EXCLUDE total) INTO NAME column_name VALUE filled
)
