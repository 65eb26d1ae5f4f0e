SELECT DISTINCT run_id, step, ram, action, reward, done FROM game_steps WHERE octet_length(ram) = 128
