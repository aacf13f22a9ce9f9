-- Every cached answer with its outcome and the content of its first result set.
WITH opened AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON -> '$.resultSets[0]' END AS body
    FROM api_responses
)
SELECT * EXCLUDE (payload),
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
         WHEN json_type(body, '$.headers') IS DISTINCT FROM 'ARRAY'
           OR json_type(body, '$.rowSet') IS DISTINCT FROM 'ARRAY' THEN 'malformed'
         WHEN json_array_length(body, '$.rowSet') = 0 THEN 'empty'
         ELSE 'usable' END AS outcome
FROM opened
