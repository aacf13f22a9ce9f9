WITH train AS (
    SELECT game_date, row_number() OVER (ORDER BY game_date) AS place, count(*) OVER () AS n
    FROM {{parts/regular_games}}
    WHERE split = 'train'
), cuts AS (
    SELECT fold, game_date AS cut_date, lead(game_date) OVER (ORDER BY fold) AS next_cut
    FROM (VALUES (1), (2), (3)) AS folds (fold)
    JOIN train ON place = n - (4 - fold) * (n // 4) + 1
)
SELECT fold, cut_date,
    (SELECT count(*) FROM train WHERE game_date < cut_date) AS fit_rows,
    (SELECT count(*) FROM train
        WHERE game_date >= cut_date AND coalesce(game_date < next_cut, true)) AS test_rows
FROM cuts
