SELECT *, count(*) FILTER (done) OVER (PARTITION BY run_id ORDER BY step) - done::int AS game
FROM (SELECT DISTINCT run_id, step, reward, lives, done FROM game_steps)
