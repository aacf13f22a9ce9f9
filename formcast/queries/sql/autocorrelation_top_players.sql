WITH games AS {{parts/games}}, busiest AS (
    SELECT player_id FROM games
    GROUP BY player_id ORDER BY coalesce(sum(minutes), 0) DESC, player_id LIMIT 5
), series AS (
    SELECT player_id, target, x - avg(x) OVER whole AS deviation, count(*) OVER whole AS n,
        var_pop(x) OVER whole * n AS squares,
        row_number() OVER (whole ORDER BY game_date, game_id) AS place
    FROM (
        SELECT *, unnest(['pts', 'reb', 'ast']) AS target, unnest([pts, reb, ast]) AS x
        FROM games SEMI JOIN busiest USING (player_id)
    )
    WHERE x IS NOT NULL
    WINDOW whole AS (PARTITION BY player_id, target)
), lags AS (
    SELECT player_id, target, (a.place - b.place)::INT AS lag, a.n,
        sum(a.deviation * b.deviation) / nullif(any_value(a.squares), 0) AS acf
    FROM series AS a JOIN series AS b USING (player_id, target)
    WHERE a.place - b.place BETWEEN 0 AND 10
    GROUP BY ALL
)
SELECT *, if(lag = 0, 0 * acf, 1.96 * sqrt((1 + 2 * (sum(acf ** 2) OVER shorter - 1)) / n)) AS band
FROM lags
WINDOW shorter AS (
    PARTITION BY player_id, target ORDER BY lag ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
