SELECT split, count(game_id) AS n_rows, count(DISTINCT player_id) AS n_players,
    100 * count(game_id) / nullif(sum(count(game_id)) OVER (), 0) AS share_pct,
    min(game_date) AS first_date, max(game_date) AS last_date,
    coalesce(min(game_date) > max(max(game_date)) OVER (
        ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS chronological
FROM (VALUES ('train', 1), ('val', 2), ('test', 3)) AS splits (split, place)
LEFT JOIN {{parts/regular_games}} USING (split)
GROUP BY split, place
