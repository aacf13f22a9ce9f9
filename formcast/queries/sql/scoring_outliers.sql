WITH games AS {{scoring_zscores}}, outliers AS (
    SELECT *, row_number() OVER (ORDER BY round(z_score, 9) DESC, player_id, game_id)::INT AS place
    FROM games
    WHERE abs(z_score) > 2 + 1e-9
)
SELECT * EXCLUDE (place), if(place <= 10, place, NULL) AS top_rank,
    100 * count(*) OVER () / (SELECT count(*) FROM games) AS outlier_pct
FROM outliers
