-- with: episode_records, timestep_batches
SELECT later.run_id, later.batch,
       (row_number() OVER (PARTITION BY later.run_id, later.batch ORDER BY total_reward DESC, episode))::int AS place,
       episode, total_reward, played.batch = later.batch AS is_new
FROM timestep_batches played
JOIN episode_records USING (run_id, episode)
JOIN (SELECT DISTINCT run_id, batch FROM timestep_batches) later
  ON later.run_id = played.run_id AND later.batch >= played.batch
QUALIFY place <= 40
