WITH parsed AS (
    SELECT run_id,
           CASE WHEN json_valid(content) AND NOT regexp_matches(content, ':\s*(NaN|-?Infinity)|,\s*}\s*$')
                THEN if(json_type(content) = 'OBJECT', content, NULL) END AS doc
    FROM run_files WHERE file_name = 'params.json'
), entries AS (
    SELECT run_id, key, arg_max(type, id) AS kind, arg_max_null(value ->> '$', id) AS value
    FROM parsed, json_each(doc) GROUP BY ALL
), typed AS (
    SELECT run_id,
           map(list(key), list(if(kind = 'VARCHAR', value, NULL))) AS texts,
           map(list(key), list(if(kind LIKE '%BIGINT', try_cast(value AS bigint), NULL))) AS wholes,
           map(list(key), list(if(kind LIKE '%BIGINT' OR kind = 'DOUBLE', try_cast(value AS double), NULL))) AS numbers,
           map(list(key), list(if(kind = 'BOOLEAN', value = 'true', NULL))) AS flags
    FROM entries GROUP BY ALL
)
SELECT run_id, doc IS NOT NULL AS valid,
       texts['exp_name'] AS exp_name, texts['env_name'] AS env_name, texts['logdir'] AS logdir,
       wholes['n_iter'] AS n_iter, wholes['min_timesteps_per_batch'] AS min_timesteps_per_batch,
       wholes['seed'] AS seed, wholes['n_layers'] AS n_layers, wholes['size'] AS size,
       numbers['gamma'] AS gamma, numbers['learning_rate'] AS learning_rate,
       numbers['max_path_length'] AS max_path_length,
       flags['reward_to_go'] AS reward_to_go, flags['animate'] AS animate,
       flags['normalize_advantages'] AS normalize_advantages, flags['nn_baseline'] AS nn_baseline,
       flags['store_rewards'] AS store_rewards
FROM parsed LEFT JOIN typed USING (run_id)
