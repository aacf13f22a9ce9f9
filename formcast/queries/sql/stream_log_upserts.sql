SELECT player_id, game_id, season_id, game_date, matchup, minutes, pts, reb, ast, update_id
FROM {{parts/newest_logs}}
WHERE was_delivered
