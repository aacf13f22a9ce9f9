WITH charts AS (
    SELECT player_id, game_id,
        sum(coalesce(shot_attempted_flag, 0))::BIGINT AS chart_fga,
        sum(coalesce(shot_made_flag, 0))::BIGINT AS chart_fgm
    FROM shots
    GROUP BY ALL
), logs AS (
    SELECT DISTINCT player_id, game_id, fga AS log_fga, fgm AS log_fgm FROM game_logs
)
SELECT player_id, game_id,
    CASE WHEN logs.game_id IS NULL THEN 'orphan_shots'
         WHEN charts.game_id IS NULL THEN if(log_fga > 0, 'no_chart', NULL)
         WHEN log_fga != chart_fga OR log_fgm != chart_fgm THEN 'mismatch' END AS problem,
    chart_fga, chart_fgm, log_fga, log_fgm
FROM charts FULL JOIN logs USING (player_id, game_id)
WHERE problem IS NOT NULL
