SELECT * FROM {{parts/scored_games}} WHERE split = 'test'
