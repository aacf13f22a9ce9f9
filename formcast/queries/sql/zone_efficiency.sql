WITH zones AS (
    SELECT shot_zone_basic AS zone, count(*) AS n_shots,
        100 * count(*) / (SELECT count(*) FROM shots) AS share_pct,
        count(shot_made_flag) AS attempts, coalesce(sum(shot_made_flag), 0)::BIGINT AS makes,
        100 * makes / nullif(attempts, 0) AS fg_pct
    FROM shots
    WHERE shot_zone_basic IS NOT NULL
    GROUP BY shot_zone_basic
)
SELECT *, row_number() OVER (ORDER BY fg_pct DESC NULLS LAST, zone)::INT AS rank FROM zones
