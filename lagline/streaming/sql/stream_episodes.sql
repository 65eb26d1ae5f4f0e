-- with: episode_steps
SELECT run_id, episode, min(step) AS first_step, max(step) AS last_step, count(*)::int AS n_steps,
       sum(reward) AS total_reward, max(ending) AS ending
FROM episode_steps GROUP BY run_id, episode HAVING count(ending) > 0
