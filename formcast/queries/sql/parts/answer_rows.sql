-- The rows of each request's latest usable answer, as maps from header to text and to numbers.
WITH latest AS (
    SELECT *, [lower(h) FOR h IN json_extract_string(body, '$.headers[*]')] AS headers
    FROM {{parts/answers}}
    WHERE outcome = 'usable'
    QUALIFY row_number() OVER (
        PARTITION BY endpoint, player_id, season ORDER BY fetched_at DESC, response_id DESC) = 1
), entries AS (
    SELECT endpoint, response_id, player_id, player_name, season, headers,
        list_distinct(headers) AS fields,
        json_extract_string(unnest(json_extract(body, '$.rowSet[*]')), '$[*]') AS cells
    FROM latest
), texts AS (
    SELECT *, [cells[list_position(headers, field)] FOR field IN fields] AS texts FROM entries
), numbers AS (
    SELECT *,
        [if(isfinite(try_cast(t AS DOUBLE)), try_cast(t AS DOUBLE), NULL) FOR t IN texts] AS xs
    FROM texts
)
SELECT endpoint, response_id, player_id, player_name, season,
    map(fields, texts) AS txt,
    map(fields, xs) AS num,
    map(fields, [if(x = floor(x), try_cast(x AS BIGINT), NULL) FOR x IN xs]) AS whole
FROM numbers
