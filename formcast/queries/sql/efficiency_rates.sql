SELECT player_id, game_id, game_date,
    sum(pts) FILTER (pts + fga + fta IS NOT NULL) OVER last_5
        / nullif(sum(2 * (fga + 0.44 * fta)) FILTER (pts + fga + fta IS NOT NULL) OVER last_5, 0)
        AS true_shooting,
    sum(fgm + 0.5 * fg3m) FILTER (fgm + fg3m + fga IS NOT NULL) OVER last_5
        / nullif(sum(fga) FILTER (fgm + fg3m + fga IS NOT NULL) OVER last_5, 0)
        AS effective_fg,
    sum(48 * ast) FILTER (ast + minutes IS NOT NULL) OVER last_5
        / nullif(sum(minutes) FILTER (ast + minutes IS NOT NULL) OVER last_5, 0)
        AS assist_rate,
    sum(48 * reb) FILTER (reb + minutes IS NOT NULL) OVER last_5
        / nullif(sum(minutes) FILTER (reb + minutes IS NOT NULL) OVER last_5, 0)
        AS rebound_rate,
    sum(pts) FILTER (pts + minutes IS NOT NULL) OVER last_5
        / nullif(sum(minutes) FILTER (pts + minutes IS NOT NULL) OVER last_5, 0)
        AS pts_per_minute,
    sum(fta) FILTER (fta + fga IS NOT NULL) OVER last_5
        / nullif(sum(fga) FILTER (fta + fga IS NOT NULL) OVER last_5, 0)
        AS ft_rate,
    sum(fg3a) FILTER (fg3a + fga IS NOT NULL) OVER last_5
        / nullif(sum(fga) FILTER (fg3a + fga IS NOT NULL) OVER last_5, 0)
        AS three_point_rate
FROM {{parts/games}}
WINDOW last_5 AS (
    PARTITION BY player_id ORDER BY game_date, game_id ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
