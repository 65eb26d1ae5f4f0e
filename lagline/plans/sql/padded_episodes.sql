-- with: episode_records
SELECT run_id, episode, n_steps, list_resize(rewards, 200, 0::double) AS rewards,
       [place < n_steps FOR place IN range(200)] AS mask, episode_records.rewards[n_steps] AS last_reward
FROM episode_records
