-- One row per game log row and target with a value.
SELECT * FROM (
    SELECT unnest(['pts', 'reb', 'ast']) AS target, unnest([pts, reb, ast])::DOUBLE AS x,
        CASE WHEN minutes <= 0 THEN NULL WHEN minutes <= 10 THEN '<10 min'
             WHEN minutes <= 20 THEN '10-20 min' WHEN minutes <= 30 THEN '20-30 min'
             WHEN minutes <= 48 THEN '30+ min' END AS minutes_group
    FROM {{parts/typed_logs}}
)
WHERE x IS NOT NULL
