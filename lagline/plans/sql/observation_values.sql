SELECT rollout_id, step, task, unnest(range(len(observation)))::int AS dimension,
       unnest([if(isfinite(x), x::double, NULL) FOR x IN observation]) AS x
FROM (SELECT DISTINCT ON (rollout_id, step) * FROM expert_steps)
