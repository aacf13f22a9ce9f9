-- Every dated game once.
SELECT DISTINCT *,
    coalesce(contains(matchup, 'vs.'), false) AS at_home,
    nullif(regexp_extract(matchup, '([^ ]+) *$', 1), '') AS opponent
FROM {{parts/typed_logs}}
WHERE game_date IS NOT NULL
