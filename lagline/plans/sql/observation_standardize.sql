-- with: observation_values
WITH scaled AS (
    SELECT *, (x - avg(x) OVER alike) / (stddev_pop(x) OVER alike + 1e-5) AS z
    FROM observation_values
    WINDOW alike AS (PARTITION BY task, dimension)
)
SELECT rollout_id, step, task,
       coalesce(list(z ORDER BY dimension) FILTER (dimension IS NOT NULL), []) AS standardized
FROM (SELECT DISTINCT rollout_id, step, task FROM expert_steps)
LEFT JOIN scaled USING (rollout_id, step, task)
GROUP BY ALL
