-- with: observation_values
SELECT task, coalesce(dimension, -1) AS dimension, count(*) AS n, sum(x) AS total, avg(x) AS mean,
       var_pop(x) AS variance, stddev_pop(x) AS deviation, min(x) AS "least", max(x) AS "greatest"
FROM observation_values WHERE x IS NOT NULL
GROUP BY GROUPING SETS ((task, observation_values.dimension), (task))
