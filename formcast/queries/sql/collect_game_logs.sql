SELECT player_id, game_id, season_id,
    season_id[2:5] || '-' || (season_id[4:5]::INT + 1) AS season,
    game_date, cohort.player_name, matchup, minutes,
    fga, fg_pct, fg3a, fg3_pct, fta, ft_pct, reb, ast, tov, pts
FROM {{parts/typed_logs}} AS logs
JOIN {{top_players_per_season}} AS cohort USING (player_id)
WHERE is_first AND season_id IN ('22019', '22020', '22021', '22022', '22023')
