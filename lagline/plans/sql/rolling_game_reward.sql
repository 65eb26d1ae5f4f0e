-- with: numbered_games
WITH finished AS (
    SELECT run_id, game, max(step) AS end_step, sum(reward) AS game_return
    FROM numbered_games GROUP BY ALL HAVING bool_or(done)
), rolled AS (
    SELECT *, avg(game_return) OVER (PARTITION BY run_id ORDER BY game ROWS 99 PRECEDING) AS mean_return FROM finished
)
SELECT *, max(mean_return) FILTER (game >= 100) OVER (PARTITION BY run_id ORDER BY game) AS best_mean FROM rolled
