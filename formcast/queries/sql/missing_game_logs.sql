WITH listed AS (
    SELECT DISTINCT player_id, season, game_id,
        (player_id, game_id) NOT IN (SELECT (player_id, game_id) FROM game_logs) AS is_missing
    FROM league_log
    WHERE season_type = 'Regular Season'
        AND season IN ('2019-20', '2020-21', '2021-22', '2022-23', '2023-24')
)
SELECT player_id, season, count(*) AS listed_games, count(*) FILTER (is_missing) AS missing_games,
    100 * missing_games / listed_games AS missing_pct, bool_and(is_missing) AS whole_season
FROM listed
GROUP BY player_id, season
HAVING missing_games > 0
