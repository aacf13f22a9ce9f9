SELECT player_id, game_id, season_id, game_date, player_name, matchup, minutes,
    fgm, fga, fg_pct, reb, ast, tov, pts, update_id,
    CASE WHEN update_id IS NULL THEN 'kept' WHEN was_stored THEN 'updated' ELSE 'inserted' END
        AS outcome
FROM {{parts/newest_logs}}
