-- The five-game baseline's forecast and error for every regular game and target.
SELECT *, predicted - actual AS error, abs(predicted - actual) AS abs_error
FROM (
    SELECT *,
        unnest(['pts', 'reb', 'ast']) AS target,
        unnest([pts, reb, ast]) AS actual,
        unnest([pts_last_5, reb_last_5, ast_last_5]) AS predicted
    FROM {{parts/regular_games}}
)
WHERE actual IS NOT NULL AND predicted IS NOT NULL
