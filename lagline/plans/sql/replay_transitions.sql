-- with: memory_steps
SELECT run_id, step, ram AS observation, action, reward, done,
       lead(step) OVER along AS next_step, lead(ram) OVER along AS next_observation
FROM memory_steps
WINDOW along AS (PARTITION BY run_id ORDER BY step)
QUALIFY next_step IS NOT NULL
