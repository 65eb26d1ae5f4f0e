-- with: rolling_game_reward
SELECT run_id, last_step, count(game) AS games, arg_max(mean_return, game) AS mean_return, max(best_mean) AS best_mean
FROM (SELECT run_id, max(step) AS last_step FROM game_steps GROUP BY ALL)
LEFT JOIN rolling_game_reward USING (run_id)
GROUP BY run_id, last_step
