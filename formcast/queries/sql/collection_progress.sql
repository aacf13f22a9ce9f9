SELECT endpoint, player_id, season, count(*) AS attempts,
    count(*) FILTER (outcome = 'failed') AS n_failed,
    count(*) FILTER (outcome = 'malformed') AS n_malformed,
    count(*) FILTER (outcome = 'empty') AS n_empty,
    count(*) FILTER (outcome = 'usable') AS n_usable,
    last(outcome ORDER BY fetched_at, response_id) AS last_outcome,
    coalesce(last(json_array_length(body, '$.rowSet') ORDER BY fetched_at, response_id)
        FILTER (outcome = 'usable'), 0)::BIGINT AS data_rows,
    n_usable + n_empty = 0 AS pending
FROM {{parts/answers}}
GROUP BY endpoint, player_id, season
