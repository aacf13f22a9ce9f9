WITH logs AS {{parts/typed_logs}}, defects (measure, subject, n) AS (
    SELECT 'nulls', subject, (SELECT count(*) FROM logs) - filled
    FROM (
        UNPIVOT (
            SELECT count(COLUMNS('^(player_id|game_id|pts|reb|ast|minutes|fga|fg_pct)$')) FROM logs
        ) ON COLUMNS(*) INTO NAME subject VALUE filled
    )
    UNION ALL SELECT 'nulls', 'game_date', count(*) - count(game_date) FROM game_logs
    UNION ALL SELECT 'unreadable_dates', '', count(game_date) - (SELECT count(game_date) FROM logs)
        FROM game_logs
    UNION ALL SELECT 'duplicates', '', count(*) - count(DISTINCT (player_id, game_id)) FROM logs
), stored AS (
    SELECT column_name, column_type FROM (DESCRIBE game_logs)
), schema_defects (measure, n) AS (
    SELECT 'missing_columns', 17 - count(*) FROM stored
    WHERE column_name IN ('player_id', 'game_id', 'game_date', 'pts', 'reb', 'ast', 'minutes',
        'fga', 'fg_pct', 'season_id', 'matchup', 'fg3a', 'fg3_pct', 'fta', 'ft_pct', 'tov',
        'player_name')
    UNION ALL SELECT 'wrong_types', count(*) FROM stored
    WHERE column_name IN ('player_id', 'pts', 'reb', 'ast') AND column_type != 'BIGINT'
        OR column_name = 'fg_pct' AND column_type != 'DOUBLE'
)
SELECT *, 100 * n / (SELECT nullif(count(*), 0) FROM logs) AS pct, NULL::DATE AS on_date,
    n = 0 AS passed
FROM defects
UNION ALL SELECT measure, '', n, NULL, NULL, n = 0 FROM schema_defects
UNION ALL SELECT 'rows', '', count(*), NULL, NULL, NULL FROM logs
UNION ALL SELECT 'players', '', count(DISTINCT player_id), NULL, NULL, NULL FROM logs
UNION ALL SELECT 'season_rows', season_id, count(*), NULL, NULL, NULL FROM logs GROUP BY season_id
UNION ALL SELECT 'first_date', '', NULL, NULL, min(game_date), NULL FROM logs
UNION ALL SELECT 'last_date', '', NULL, NULL, max(game_date), NULL FROM logs
