WITH figures AS {{parts/target_values}}, boxes AS (
    SELECT target, minutes_group, count(*) AS n,
        quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3
    FROM figures
    GROUP BY ALL
), fenced AS (
    SELECT *, x BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM figures JOIN boxes USING (target, minutes_group)
)
SELECT target, minutes_group, n, q1, q2, q3,
    least(min(x) FILTER (inside), q1) AS whisker_lo,
    greatest(max(x) FILTER (inside), q3) AS whisker_hi,
    count(*) FILTER (NOT inside) AS n_outliers
FROM fenced
GROUP BY target, minutes_group, n, q1, q2, q3
