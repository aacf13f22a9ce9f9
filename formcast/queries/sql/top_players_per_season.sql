WITH totals AS (
    SELECT season, player_id, player_name,
        coalesce(sum(if(isnan(minutes), NULL, minutes)), 0) AS total_minutes
    FROM league_log
    WHERE season_type = 'Regular Season' AND player_name IS NOT NULL
        AND season IN ('2019-20', '2020-21', '2021-22', '2022-23', '2023-24')
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY season ORDER BY total_minutes DESC, player_id, player_name)::INT AS rank
    FROM totals
    QUALIFY rank <= 200
)
SELECT season, rank, player_id, player_name, total_minutes,
    row_number() OVER (PARTITION BY player_id ORDER BY season, rank) = 1 AS is_first
FROM ranked
