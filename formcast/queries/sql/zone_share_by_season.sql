WITH counts AS (
    SELECT season, shot_zone_basic AS zone, count(*) AS n
    FROM shots
    WHERE shot_zone_basic IS NOT NULL
    GROUP BY ALL
), cells AS (
    SELECT season, sum(n) AS total, unnest((SELECT list(DISTINCT zone) FROM counts)) AS zone
    FROM counts
    GROUP BY season
)
SELECT season, zone, coalesce(n, 0) AS n_shots, 100 * n_shots / total AS share_pct
FROM cells LEFT JOIN counts USING (season, zone)
