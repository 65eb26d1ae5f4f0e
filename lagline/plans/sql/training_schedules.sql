SELECT DISTINCT run_id, step,
       CASE WHEN step < 0 OR step >= 5000000 THEN 0.01
            WHEN step < 1000000 THEN 1 - 0.9 * step / 1e6
            ELSE 0.1 - 0.09 * (step - 1e6) / 4e6 END AS exploration,
       CASE WHEN step < 0 OR step >= 5000000 THEN 0.00005
            WHEN step < 1000000 THEN 0.001
            ELSE 0.001 - 0.0005 * (step - 1e6) / 4e6 END AS learning_rate,
       1 - 0.9 * least(step / 1e6, 1) AS linear_exploration
FROM game_steps
