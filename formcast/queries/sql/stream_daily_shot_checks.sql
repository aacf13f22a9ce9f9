SELECT fetched_at::DATE AS fetch_date, count(*) AS n_rows,
    count(*) FILTER (game_date IS NULL OR shot_zone_basic IS NULL OR shot_distance IS NULL
        OR shot_made_flag IS NULL OR shot_attempted_flag IS NULL) AS incomplete_rows,
    count(*) FILTER (fetched_at::DATE - game_date > 1) AS late_rows,
    coalesce(100 * sum(shot_made_flag) / nullif(sum(shot_attempted_flag), 0), 0) AS fg_pct,
    fg_pct BETWEEN 40 AND 50 AS fg_passed,
    max(shot_distance) AS max_distance,
    count(*) FILTER (shot_distance > 95) = 0 AS distance_passed
FROM {{parts/typed_shots}}
GROUP BY fetch_date
