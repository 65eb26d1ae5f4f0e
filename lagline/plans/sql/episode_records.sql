-- with: episode_steps
SELECT run_id, episode, min(step) AS first_step, count(*)::int AS n_steps, count(ending) > 0 AS finished,
       sum(reward) AS total_reward, list(observation ORDER BY step) AS observations,
       list(action ORDER BY step) AS actions, list(action_vector ORDER BY step) AS action_vectors,
       list(reward ORDER BY step) AS rewards
FROM episode_steps GROUP BY ALL
