WITH days AS (
    SELECT player_id, game_id, game_date,
        CASE WHEN regexp_full_match(season_id[2:5], '\d{4}')
             THEN (game_date - make_date(season_id[2:5]::INT, 10, 1))::INT END AS days_into_season
    FROM {{parts/games}}
), placed AS (
    SELECT *,
        (days_into_season - min(days_into_season) OVER ())
            / nullif(max(days_into_season) OVER () - min(days_into_season) OVER (), 0) AS days_norm,
        days_norm ** 2 AS days_norm_sq,
        CASE WHEN days_into_season BETWEEN 0 AND 100 THEN 'Early'
             WHEN days_into_season BETWEEN 101 AND 180 THEN 'Peak'
             WHEN days_into_season BETWEEN 181 AND 320 THEN 'Late' END AS season_phase
    FROM days
)
SELECT *, if(season_phase = 'Early', 1, 0) AS phase_early,
    if(season_phase = 'Peak', 1, 0) AS phase_peak, if(season_phase = 'Late', 1, 0) AS phase_late
FROM placed
