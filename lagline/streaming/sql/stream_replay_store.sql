-- with: replay_retention
SELECT run_id, step, ram, action, reward, done FROM replay_retention
