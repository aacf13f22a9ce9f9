WITH points AS (
    SELECT target, actual AS x, predicted AS y FROM {{parts/scored_tests}}
), scaled AS (
    SELECT *, min(x) OVER whole AS x_min, (max(x) OVER whole - x_min) / 30 AS x_width,
        min(y) OVER whole AS y_min, (max(y) OVER whole - y_min) / 30 AS y_width
    FROM points
    WHERE x IS NOT NULL AND y IS NOT NULL
    WINDOW whole AS (PARTITION BY target)
), placed AS (
    SELECT *,
        if(x_width = 0, 1, least(30, floor((x - x_min + 1e-9) / x_width) + 1))::INT AS x_bin,
        if(y_width = 0, 1, least(30, floor((y - y_min + 1e-9) / y_width) + 1))::INT AS y_bin
    FROM scaled
)
SELECT target, x_bin, y_bin, x_min + (x_bin - 1) * x_width AS x_lo,
    y_min + (y_bin - 1) * y_width AS y_lo, count(*) AS n
FROM placed
GROUP BY ALL
