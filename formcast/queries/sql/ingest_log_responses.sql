SELECT response_id, player_id, player_name, season,
    txt['season_id'] AS season_id, txt['game_id'] AS game_id,
    CASE WHEN regexp_full_match(txt['game_date'], '[A-Za-z]{3} \d\d, \d{4}|\d{4}-\d\d-\d\d')
         THEN try_strptime(txt['game_date'], ['%b %d, %Y', '%Y-%m-%d'])::DATE END AS game_date,
    txt['matchup'] AS matchup, num['min'] AS minutes,
    whole['fga'] AS fga, num['fg_pct'] AS fg_pct,
    whole['fg3a'] AS fg3a, num['fg3_pct'] AS fg3_pct,
    whole['fta'] AS fta, num['ft_pct'] AS ft_pct,
    whole['reb'] AS reb, whole['ast'] AS ast, whole['tov'] AS tov, whole['pts'] AS pts
FROM {{parts/answer_rows}}
WHERE endpoint = 'game_log' AND txt['game_id'] IS NOT NULL
