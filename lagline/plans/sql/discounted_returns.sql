-- with: episode_steps, run_params_table
WITH ahead AS (
    SELECT run_id, step, episode, if(gamma BETWEEN 0 AND 1, gamma, 1) AS gamma,
           list(reward) OVER (PARTITION BY run_id, episode ORDER BY step DESC ROWS UNBOUNDED PRECEDING) AS rewards
    FROM episode_steps LEFT JOIN (SELECT run_id, gamma FROM run_params_table) USING (run_id)
), folded AS (
    SELECT *, list_reduce(rewards, lambda later, reward: reward + gamma * later) AS reward_to_go FROM ahead
)
SELECT run_id, step, gamma, reward_to_go,
       arg_min(reward_to_go, step) OVER (PARTITION BY run_id, episode) AS episode_return
FROM folded
