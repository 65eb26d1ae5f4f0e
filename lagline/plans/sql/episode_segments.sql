-- with: episode_steps
SELECT run_id, step, episode, t, ending FROM episode_steps
