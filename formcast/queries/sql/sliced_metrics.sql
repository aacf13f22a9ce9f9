WITH games AS (
    SELECT *, lower(trim(split_part(listed_position, '-', 1))) AS first_position,
        coalesce(sum(minutes) OVER (PARTITION BY target, player_id), 0) AS total_minutes
    FROM {{parts/scored_tests}} LEFT JOIN (SELECT player_id, listed_position FROM players)
        USING (player_id)
), ranked AS (
    SELECT *,
        dense_rank() OVER (PARTITION BY target ORDER BY total_minutes DESC, player_id) AS place
    FROM games
), sliced AS (
    SELECT *, unnest(['overall', 'top_20', 'position', 'rest', 'venue']) AS slice, unnest([
        'all',
        if(place <= 20, 'all', NULL),
        if(first_position IN ('guard', 'forward', 'center'), first_position, 'unknown'),
        if(rest_days >= 3, '3+', rest_days::VARCHAR),
        if(at_home, 'home', 'away')]) AS label
    FROM ranked
)
SELECT target, slice, label, count(*) AS n, avg(abs_error) AS mae, sqrt(avg(error ** 2)) AS rmse,
    1 - avg(error ** 2) / nullif(var_pop(actual), 0) AS r2,
    avg(100 * abs(error / nullif(actual, 0))) AS mape
FROM sliced
WHERE label IS NOT NULL
GROUP BY target, slice, label
