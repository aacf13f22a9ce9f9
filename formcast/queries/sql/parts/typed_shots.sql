-- Every shot, with the date parsed and the coarse zone.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(game_date, '\d{8}')
         THEN try_strptime(game_date, '%Y%m%d')::DATE END AS game_date),
    CASE WHEN shot_zone_basic = 'Restricted Area' THEN 'restricted_area'
         WHEN shot_zone_basic = 'In The Paint (Non-RA)' THEN 'paint'
         WHEN shot_zone_basic = 'Mid-Range' THEN 'midrange'
         WHEN shot_zone_basic IN ('Above the Break 3', 'Left Corner 3', 'Right Corner 3')
             THEN 'three_pt'
         ELSE 'other' END AS zone
FROM shots
