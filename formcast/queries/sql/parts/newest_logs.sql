-- The winning version of every game among the stored logs and their updates.
WITH updates AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(game_date, '[A-Za-z]{3} \d\d, \d{4}|\d{4}-\d\d-\d\d')
             THEN try_strptime(game_date, ['%b %d, %Y', '%Y-%m-%d'])::DATE END AS game_date,
        if(isnan(minutes), NULL, minutes) AS minutes,
        if(isnan(fg_pct), NULL, fg_pct) AS fg_pct)
    FROM log_updates
)
SELECT *,
    bool_or(update_id IS NULL) OVER game AS was_stored,
    bool_or(update_id IS NOT NULL) OVER game AS was_delivered
FROM (SELECT * FROM {{parts/typed_logs}} UNION ALL BY NAME SELECT * FROM updates)
WINDOW game AS (PARTITION BY player_id, game_id)
QUALIFY row_number() OVER (game ORDER BY fetched_at DESC, update_id DESC NULLS LAST) = 1
