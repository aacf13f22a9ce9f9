SELECT player_id, game_id, game_date,
    avg(restricted_area_fga_pct) OVER last_5 AS restricted_area_fga_pct_last_5,
    avg(restricted_area_fga_pct) OVER last_10 AS restricted_area_fga_pct_last_10,
    avg(paint_fga_pct) OVER last_5 AS paint_fga_pct_last_5,
    avg(paint_fga_pct) OVER last_10 AS paint_fga_pct_last_10,
    avg(midrange_fga_pct) OVER last_5 AS midrange_fga_pct_last_5,
    avg(midrange_fga_pct) OVER last_10 AS midrange_fga_pct_last_10,
    avg(three_pt_fga_pct) OVER last_5 AS three_pt_fga_pct_last_5,
    avg(three_pt_fga_pct) OVER last_10 AS three_pt_fga_pct_last_10,
    avg(restricted_area_fg_pct) OVER last_5 AS restricted_area_fg_pct_last_5,
    avg(restricted_area_fg_pct) OVER last_10 AS restricted_area_fg_pct_last_10,
    avg(paint_fg_pct) OVER last_5 AS paint_fg_pct_last_5,
    avg(paint_fg_pct) OVER last_10 AS paint_fg_pct_last_10,
    avg(midrange_fg_pct) OVER last_5 AS midrange_fg_pct_last_5,
    avg(midrange_fg_pct) OVER last_10 AS midrange_fg_pct_last_10,
    avg(three_pt_fg_pct) OVER last_5 AS three_pt_fg_pct_last_5,
    avg(three_pt_fg_pct) OVER last_10 AS three_pt_fg_pct_last_10,
    avg(avg_shot_distance) OVER last_5 AS avg_shot_distance_last_5,
    avg(avg_shot_distance) OVER last_10 AS avg_shot_distance_last_10,
    avg(shot_quality_score) OVER last_5 AS shot_quality_score_last_5,
    avg(shot_quality_score) OVER last_10 AS shot_quality_score_last_10
FROM {{game_shot_profile}}
WINDOW career AS (PARTITION BY player_id ORDER BY game_date, game_id),
    last_5 AS (career ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING),
    last_10 AS (career ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
