-- with: numbered_games
WITH flagged AS (
    SELECT *,
           done OR coalesce(lives > 0 AND lives < lag(lives) OVER (PARTITION BY run_id, game ORDER BY step), false) AS ends
    FROM numbered_games
), labelled AS (
    SELECT *, count(*) FILTER (ends) OVER (PARTITION BY run_id ORDER BY step) - ends::int AS episode FROM flagged
)
SELECT run_id, episode, game, min(step) AS first_step, count(*) AS n_steps, sum(reward) AS total_reward,
       CASE WHEN bool_or(done) THEN 'game_over' WHEN bool_or(ends) THEN 'life_lost' ELSE 'open' END AS ending
FROM labelled GROUP BY run_id, episode, game
