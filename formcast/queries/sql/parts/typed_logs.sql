-- Every game log row, with the date parsed and NaN as null.
SELECT * REPLACE (
    CASE WHEN regexp_full_match(game_date, '[A-Za-z]{3} \d\d, \d{4}|\d{4}-\d\d-\d\d')
         THEN try_strptime(game_date, ['%b %d, %Y', '%Y-%m-%d'])::DATE END AS game_date,
    if(isnan(minutes), NULL, minutes) AS minutes,
    if(isnan(fg_pct), NULL, fg_pct) AS fg_pct,
    if(isnan(fg3_pct), NULL, fg3_pct) AS fg3_pct,
    if(isnan(ft_pct), NULL, ft_pct) AS ft_pct)
FROM game_logs
