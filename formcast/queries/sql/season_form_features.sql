WITH scores AS (
    SELECT player_id, game_id, game_date,
        coalesce(avg(pts) OVER season, 0) AS pts_season_avg,
        coalesce(avg(reb) OVER season, 0) AS reb_season_avg,
        coalesce(avg(ast) OVER season, 0) AS ast_season_avg,
        if(count(pts) OVER last_3 >= 2 AND count(pts) OVER last_10 >= 5,
            (avg(pts) OVER last_3 - avg(pts) OVER last_10) / (avg(pts) OVER last_10 + 1e-6), 0)
            AS pts_hot_hand_score,
        if(count(reb) OVER last_3 >= 2 AND count(reb) OVER last_10 >= 5,
            (avg(reb) OVER last_3 - avg(reb) OVER last_10) / (avg(reb) OVER last_10 + 1e-6), 0)
            AS reb_hot_hand_score,
        if(count(ast) OVER last_3 >= 2 AND count(ast) OVER last_10 >= 5,
            (avg(ast) OVER last_3 - avg(ast) OVER last_10) / (avg(ast) OVER last_10 + 1e-6), 0)
            AS ast_hot_hand_score
    FROM {{parts/games}}
    WINDOW career AS (PARTITION BY player_id ORDER BY game_date, game_id),
        last_3 AS (career ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
        last_10 AS (career ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
        season AS (PARTITION BY player_id, season_id ORDER BY game_date, game_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT *,
    (pts_hot_hand_score > 0.1)::INT AS pts_hot_hand_binary,
    (reb_hot_hand_score > 0.1)::INT AS reb_hot_hand_binary,
    (ast_hot_hand_score > 0.1)::INT AS ast_hot_hand_binary
FROM scores
