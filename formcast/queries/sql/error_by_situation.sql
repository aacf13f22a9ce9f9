SELECT target,
    count(*) FILTER (at_home) AS home_n, avg(abs_error) FILTER (at_home) AS home_mae,
    count(*) FILTER (NOT at_home) AS away_n, avg(abs_error) FILTER (NOT at_home) AS away_mae,
    home_mae - away_mae AS venue_gap,
    count(*) FILTER (rest = 0) AS rest_0_n, avg(abs_error) FILTER (rest = 0) AS rest_0_mae,
    count(*) FILTER (rest = 1) AS rest_1_n, avg(abs_error) FILTER (rest = 1) AS rest_1_mae,
    count(*) FILTER (rest = 2) AS rest_2_n, avg(abs_error) FILTER (rest = 2) AS rest_2_mae,
    count(*) FILTER (rest >= 3) AS rest_3_n, avg(abs_error) FILTER (rest >= 3) AS rest_3_mae
FROM (SELECT *, rest_days AS rest FROM {{parts/scored_tests}})
GROUP BY target
