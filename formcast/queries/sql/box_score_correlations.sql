WITH figures AS (
    SELECT
        ['pts', 'reb', 'ast', 'minutes', 'fga', 'fg_pct', 'fg3a', 'fg3_pct', 'fta', 'ft_pct'] AS ns,
        [pts, reb, ast, minutes, fga, fg_pct, fg3a, fg3_pct, fta, ft_pct] AS xs
    FROM {{parts/typed_logs}}
), pairs AS (
    SELECT column_a, a, unnest(ns) AS column_b, unnest(xs) AS b
    FROM (SELECT *, unnest(ns) AS column_a, unnest(xs) AS a FROM figures)
)
SELECT column_a, column_b, count(a + b) AS n, nullif(corr(a, b), 'NaN'::DOUBLE) AS correlation
FROM pairs
GROUP BY column_a, column_b
