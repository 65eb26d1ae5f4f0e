-- with: episode_records, timestep_batches
SELECT run_id, batch AS iteration, avg(total_reward) AS average_return, stddev_pop(total_reward) AS std_return,
       max(total_reward) AS max_return, min(total_reward) AS min_return,
       avg(n_steps) AS ep_len_mean, stddev_pop(n_steps) AS ep_len_std, sum(n_steps)::bigint AS timesteps_this_batch,
       (sum(sum(n_steps)) OVER (PARTITION BY run_id ORDER BY batch))::bigint AS timesteps_so_far
FROM timestep_batches JOIN episode_records USING (run_id, episode, n_steps)
GROUP BY run_id, batch
