WITH games AS (
    SELECT *, nullif(regexp_extract(matchup, '[^ ]+'), '') AS team,
        fga + 0.44::DOUBLE * fta + tov AS plays
    FROM {{parts/games}}
    JOIN (SELECT player_id, game_id, min_role FROM {{player_role_features}})
        USING (player_id, game_id)
), lineups AS (
    SELECT team, season_id, game_date, game_id,
        sum(plays) FILTER (minutes IS NOT NULL)
            / nullif(sum(minutes) FILTER (plays IS NOT NULL), 0) AS pace,
        row_number() OVER (PARTITION BY team, season_id ORDER BY game_date, game_id) AS number
    FROM games WHERE team IS NOT NULL
    GROUP BY team, season_id, game_date, game_id
), placed AS (
    SELECT *, 20 * plays / nullif(minutes, 0) / nullif(pace, 0) AS usage
    FROM games LEFT JOIN lineups USING (team, season_id, game_date, game_id)
), absences AS (
    SELECT lineups.team, lineups.season_id, lineups.number, count(DISTINCT player_id) AS n_out
    FROM lineups JOIN placed ON placed.team = lineups.team AND placed.season_id = lineups.season_id
        AND lineups.number - placed.number BETWEEN 1 AND 5
    WHERE min_role IN ('Starter', 'Star') AND NOT EXISTS (
        FROM game_logs
        WHERE game_logs.player_id = placed.player_id AND game_logs.game_id = lineups.game_id)
    GROUP BY lineups.team, lineups.season_id, lineups.number
)
SELECT player_id, game_id, game_date, team,
    avg(usage) OVER (PARTITION BY player_id ORDER BY game_date, game_id
        ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS usage_rate_last_5,
    if(team IS NULL, NULL, coalesce(n_out, 0)) AS starters_out
FROM placed LEFT JOIN absences USING (team, season_id, number)
