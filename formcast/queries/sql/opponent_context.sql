WITH teams AS (
    SELECT DISTINCT * REPLACE (
        if(regexp_full_match(game_date, '\d{4}-\d\d-\d\d'), try_cast(game_date AS DATE), NULL)
            AS game_date)
    FROM team_games
), games AS {{parts/games}}, known AS (
    SELECT asked.opponent, asked.season_id, asked.game_date,
        avg(if(isnan(off_rating), NULL, off_rating)) FILTER (teams.season_id = asked.season_id)
            AS opp_off_rating,
        avg(if(isnan(def_rating), NULL, def_rating)) FILTER (teams.season_id = asked.season_id)
            AS opp_def_rating,
        list_avg(list(if(isnan(pace), NULL, pace)
            ORDER BY teams.game_date DESC, game_id DESC, team_id DESC)[1:10]) AS opp_pace_last_10
    FROM (SELECT DISTINCT opponent, season_id, game_date FROM games) AS asked
    JOIN teams ON team_abbreviation = asked.opponent AND teams.game_date < asked.game_date
    GROUP BY asked.opponent, asked.season_id, asked.game_date
)
SELECT player_id, game_id, game_date, opponent, opp_off_rating, opp_def_rating, opp_pace_last_10
FROM games LEFT JOIN known USING (opponent, season_id, game_date)
