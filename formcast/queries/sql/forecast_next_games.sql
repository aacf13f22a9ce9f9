WITH form AS (
    SELECT player_id, season_id, game_date AS last_date, split_part(trim(matchup), ' ', 1) AS team,
        avg(pts) OVER last_5 AS pred_pts, avg(reb) OVER last_5 AS pred_reb,
        avg(ast) OVER last_5 AS pred_ast
    FROM {{parts/games}}
    WINDOW career AS (PARTITION BY player_id ORDER BY game_date, game_id),
        last_5 AS (career ROWS 4 PRECEDING)
    QUALIFY lead(game_id) OVER career IS NULL
), scheduled AS (
    SELECT * REPLACE (try_cast(game_date AS DATE) AS game_date)
    FROM game_schedule
    WHERE game_status = 'Scheduled' AND regexp_full_match(game_date, '\d{4}-\d\d-\d\d')
)
SELECT player_id, game_id, game_date, if(team = home_team, away_team, home_team) AS opponent,
    if(team = home_team, 1, 0) AS is_home, (game_date - last_date)::INT AS rest_days,
    pred_pts, pred_reb, pred_ast
FROM form JOIN scheduled USING (season_id)
WHERE game_date > last_date AND team IN (home_team, away_team)
QUALIFY row_number() OVER (
    PARTITION BY player_id ORDER BY game_date, game_id, is_home DESC, opponent NULLS LAST) = 1
