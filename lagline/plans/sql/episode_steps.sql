WITH stretches AS (
    SELECT *, count(*) FILTER (done) OVER (PARTITION BY run_id ORDER BY step) - done::int AS stretch
    FROM (SELECT DISTINCT ON (run_id, step) * FROM policy_steps)
), placed AS (
    SELECT *, ((row_number() OVER (PARTITION BY run_id, stretch ORDER BY step) - 1) % 200)::int AS t FROM stretches
)
SELECT *, count(*) FILTER (t = 0) OVER (PARTITION BY run_id ORDER BY step) - 1 AS episode,
       CASE WHEN done THEN 'done' WHEN t = 199 THEN 'cap' END AS ending
FROM placed
