WITH figures AS (
    SELECT coalesce(contains(matchup, 'vs.'), false) AS at_home,
        unnest(['pts', 'reb', 'ast', 'fg_pct', 'minutes']) AS stat,
        unnest([pts, reb, ast, fg_pct, minutes]) AS x
    FROM {{parts/typed_logs}}
)
SELECT stat, count(x) FILTER (at_home) AS home_n, count(x) FILTER (NOT at_home) AS away_n,
    avg(x) FILTER (at_home) AS home_mean, avg(x) FILTER (NOT at_home) AS away_mean,
    home_mean - away_mean AS difference, 100 * difference / nullif(away_mean, 0) AS difference_pct
FROM figures
GROUP BY stat
