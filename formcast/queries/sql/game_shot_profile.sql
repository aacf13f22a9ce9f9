WITH totals AS (
    SELECT player_id, game_id, game_date,
        coalesce(sum(shot_attempted_flag) FILTER (zone = 'restricted_area'), 0)::BIGINT
            AS restricted_area_fga,
        coalesce(sum(shot_attempted_flag) FILTER (zone = 'paint'), 0)::BIGINT AS paint_fga,
        coalesce(sum(shot_attempted_flag) FILTER (zone = 'midrange'), 0)::BIGINT AS midrange_fga,
        coalesce(sum(shot_attempted_flag) FILTER (zone = 'three_pt'), 0)::BIGINT AS three_pt_fga,
        coalesce(sum(shot_attempted_flag) FILTER (zone = 'other'), 0)::BIGINT AS other_fga,
        coalesce(sum(shot_made_flag) FILTER (zone = 'restricted_area'), 0)::BIGINT
            AS restricted_area_fgm,
        coalesce(sum(shot_made_flag) FILTER (zone = 'paint'), 0)::BIGINT AS paint_fgm,
        coalesce(sum(shot_made_flag) FILTER (zone = 'midrange'), 0)::BIGINT AS midrange_fgm,
        coalesce(sum(shot_made_flag) FILTER (zone = 'three_pt'), 0)::BIGINT AS three_pt_fgm,
        coalesce(sum(shot_made_flag) FILTER (zone = 'other'), 0)::BIGINT AS other_fgm,
        avg(shot_distance) AS distance
    FROM {{parts/typed_shots}}
    WHERE game_date IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (distance),
    restricted_area_fga + paint_fga + midrange_fga + three_pt_fga AS total_fga,
    100 * restricted_area_fga / if(total_fga = 0, 1, total_fga) AS restricted_area_fga_pct,
    100 * paint_fga / if(total_fga = 0, 1, total_fga) AS paint_fga_pct,
    100 * midrange_fga / if(total_fga = 0, 1, total_fga) AS midrange_fga_pct,
    100 * three_pt_fga / if(total_fga = 0, 1, total_fga) AS three_pt_fga_pct,
    100 * restricted_area_fgm / if(restricted_area_fga = 0, 1, restricted_area_fga)
        AS restricted_area_fg_pct,
    100 * paint_fgm / if(paint_fga = 0, 1, paint_fga) AS paint_fg_pct,
    100 * midrange_fgm / if(midrange_fga = 0, 1, midrange_fga) AS midrange_fg_pct,
    100 * three_pt_fgm / if(three_pt_fga = 0, 1, three_pt_fga) AS three_pt_fg_pct,
    distance AS avg_shot_distance,
    1.3 * restricted_area_fga_pct + paint_fga_pct + 0.8 * midrange_fga_pct + 1.1 * three_pt_fga_pct
        AS shot_quality_score
FROM totals
