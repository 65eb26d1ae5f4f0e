WITH kept AS (
    SELECT DISTINCT ON (rollout_id, step) *,
           coalesce(len(observation) > 0 AND len(action) > 0
                    AND list_bool_and([isfinite(x) IS TRUE FOR x IN observation || action]), false) AS stored
    FROM expert_steps WHERE step < 1000
), rollouts AS (
    SELECT task, rollout_id, count(*) AS n_steps, count(*) FILTER (stored) AS stored_rows, sum(reward) AS total_reward
    FROM kept GROUP BY ALL
)
SELECT task, rollout_id, n_steps, stored_rows,
       if(stored_rows > 0, sum(stored_rows) OVER (alike ORDER BY rollout_id) - stored_rows, NULL)::bigint AS first_index,
       total_reward, avg(total_reward) OVER alike AS mean_return, stddev_pop(total_reward) OVER alike AS std_return
FROM rollouts
WINDOW alike AS (PARTITION BY task)
