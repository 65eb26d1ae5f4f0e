-- with: observation_values
SELECT rollout_id, step, task, count(x) AS n, coalesce(sum(x), 0) AS total, avg(x) AS mean,
       var_pop(x) AS variance, stddev_pop(x) AS deviation, min(x) AS "least", max(x) AS "greatest"
FROM (SELECT DISTINCT rollout_id, step, task FROM expert_steps)
LEFT JOIN observation_values USING (rollout_id, step, task)
GROUP BY ALL
