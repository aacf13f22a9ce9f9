WITH games AS (
    SELECT 'old' AS edition, player_id, game_id, game_date, pts, reb, ast FROM {{parts/games}}
    UNION ALL
    SELECT 'new', player_id, game_id, game_date, pts, reb, ast FROM {{parts/newest_logs}}
    WHERE game_date IS NOT NULL
), averaged AS (
    SELECT edition, player_id, game_id, game_date, [
        avg(pts) OVER last_3, avg(pts) OVER last_5, avg(pts) OVER last_10,
        avg(reb) OVER last_3, avg(reb) OVER last_5, avg(reb) OVER last_10,
        avg(ast) OVER last_3, avg(ast) OVER last_5, avg(ast) OVER last_10] AS means
    FROM games
    WINDOW career AS (PARTITION BY edition, player_id ORDER BY game_date, game_id),
        last_3 AS (career ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
        last_5 AS (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
        last_10 AS (career ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
SELECT player_id, game_id, n.game_date,
    n.means[1] AS pts_last_3, n.means[2] AS pts_last_5, n.means[3] AS pts_last_10,
    n.means[4] AS reb_last_3, n.means[5] AS reb_last_5, n.means[6] AS reb_last_10,
    n.means[7] AS ast_last_3, n.means[8] AS ast_last_5, n.means[9] AS ast_last_10,
    CASE WHEN o.edition IS NULL THEN 'added'
         WHEN n.edition IS NULL THEN 'removed'
         WHEN o.game_date != n.game_date OR list_bool_or([
             (o.means[i] IS NULL) != (n.means[i] IS NULL) OR abs(o.means[i] - n.means[i]) > 1e-9
             FOR i IN range(1, 10)]) THEN 'changed' END AS change_type
FROM (SELECT * FROM averaged WHERE edition = 'old') AS o
FULL JOIN (SELECT * FROM averaged WHERE edition = 'new') AS n USING (player_id, game_id)
WHERE change_type IS NOT NULL
