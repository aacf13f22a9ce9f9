SELECT player_id, game_id, count(*) AS shot_rows,
    min(fetched_at)::DATE AS first_seen, max(fetched_at)::DATE AS last_seen
FROM shots ANTI JOIN game_logs USING (player_id, game_id)
GROUP BY player_id, game_id
