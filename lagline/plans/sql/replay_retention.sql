-- with: memory_steps
SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY step DESC) - 1 AS age,
       least(count(*) OVER (PARTITION BY run_id), 50000) AS stored,
       count(*) OVER (PARTITION BY run_id) >= 33 AS can_sample
FROM memory_steps QUALIFY age < 50000
