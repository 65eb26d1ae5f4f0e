-- with: episode_records
WITH RECURSIVE ended AS MATERIALIZED (
    SELECT run_id, episode, n_steps FROM episode_records WHERE finished
), packed AS (
    SELECT *, 0::bigint AS batch, n_steps AS filled FROM ended WHERE episode = 0
    UNION ALL
    SELECT ended.*, batch + (filled > 1000)::int, if(filled > 1000, 0, filled) + ended.n_steps
    FROM packed JOIN ended ON ended.run_id = packed.run_id AND ended.episode = packed.episode + 1
)
SELECT run_id, episode, n_steps, batch, (max(filled) OVER whole)::bigint AS batch_steps,
       max(filled) OVER whole > 1000 AS complete
FROM packed
WINDOW whole AS (PARTITION BY run_id, batch)
