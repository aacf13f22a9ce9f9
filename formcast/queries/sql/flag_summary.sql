SELECT flag, count(*) FILTER (is_set = 1) AS n_set, count(*) FILTER (is_set = 0) AS n_unset,
    100 * avg(is_set) AS set_pct
FROM (
    UNPIVOT (
        SELECT is_home, back_to_back, is_season_opener, COLUMNS('^role_|^phase_|_binary$'),
            include_in_training, extreme_rest, low_minutes
        FROM {{build_features}}
    ) ON COLUMNS(*) INTO NAME flag VALUE is_set
)
GROUP BY flag
