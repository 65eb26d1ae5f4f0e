SELECT model_name, tensor, train_step, count(DISTINCT train_step) OVER alike AS checkpoints, shape, weights
FROM model_weights
WINDOW alike AS (PARTITION BY model_name)
QUALIFY train_step = max(train_step) OVER alike
