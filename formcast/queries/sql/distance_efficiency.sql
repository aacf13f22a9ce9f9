SELECT shot_distance, count(*) AS attempts, sum(shot_made_flag)::BIGINT AS makes,
    makes / attempts AS fg_rate
FROM shots
WHERE shot_distance IS NOT NULL AND shot_made_flag IS NOT NULL
GROUP BY shot_distance
HAVING attempts >= 100
