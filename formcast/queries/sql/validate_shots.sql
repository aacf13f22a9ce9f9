WITH pairs AS (
    SELECT DISTINCT player_id, game_id FROM shots
), defects (measure, subject, n, out_of) AS (
    SELECT 'nulls', subject, total - filled, total
    FROM (
        UNPIVOT (
            SELECT count(*) AS total, count(COLUMNS(['player_id', 'game_id', 'game_date',
                'shot_zone_basic', 'shot_distance', 'shot_made_flag', 'shot_attempted_flag']))
            FROM shots
        ) ON COLUMNS(* EXCLUDE total) INTO NAME subject VALUE filled
    )
    UNION ALL SELECT 'duplicates', '', count(*)
        - count(DISTINCT (player_id, game_id, period, minutes_remaining, seconds_remaining)),
        count(*) FROM shots
    UNION ALL SELECT 'orphans', '', count(*), (SELECT count(*) FROM pairs)
        FROM pairs ANTI JOIN game_logs USING (player_id, game_id)
), ends AS (
    SELECT unnest(['first_date', 'last_date']) AS measure,
        unnest([min(game_date), max(game_date)]) AS on_date
    FROM {{parts/typed_shots}}
), logs AS {{parts/typed_logs}}
SELECT measure, subject, n::DOUBLE AS amount, 100 * n / nullif(out_of, 0) AS pct,
    NULL::DATE AS on_date, n = 0 AS passed
FROM defects
UNION ALL SELECT 'rows', '', count(*), NULL, NULL, NULL FROM shots
UNION ALL SELECT 'players', '', count(DISTINCT player_id), NULL, NULL, NULL FROM shots
UNION ALL SELECT 'games', '', count(DISTINCT game_id), NULL, NULL, NULL FROM shots
UNION ALL SELECT 'season_rows', season, count(player_id), NULL, NULL, NULL
    FROM (SELECT unnest(['2019-20', '2020-21', '2021-22', '2022-23', '2023-24']) AS season)
    LEFT JOIN shots USING (season) GROUP BY season
UNION ALL SELECT 'fg_pct', '', rate, NULL, NULL, rate BETWEEN 40 AND 50
    FROM (SELECT coalesce(100 * sum(shot_made_flag) / nullif(sum(shot_attempted_flag), 0), 0)
        AS rate FROM shots)
UNION ALL SELECT 'max_distance', '', max(shot_distance), NULL, NULL, max(shot_distance) <= 95
    FROM shots
UNION ALL SELECT measure, '', NULL, NULL, on_date,
    on_date BETWEEN (SELECT min(game_date) FROM logs) AND (SELECT max(game_date) FROM logs)
    FROM ends
