-- with: replay_transitions
SELECT * FROM replay_transitions
