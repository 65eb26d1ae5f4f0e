-- with: sales_and_requests
WITH pairs AS (
    SELECT store_nbr, item_nbr, avg(unit_sales) FILTER (dataset = 'train') AS mean
    FROM sales_and_requests GROUP BY ALL
), sorted AS (
    SELECT store_nbr, list(mean ORDER BY mean) AS means FROM pairs WHERE mean IS NOT NULL GROUP BY ALL
), ranks AS (
    SELECT *, unnest(range(151)) * (len(means) - 1) AS place FROM sorted
), edges AS (
    SELECT DISTINCT store_nbr,
           means[place // 150 + 1]
               + (place % 150) / 150 * (means[(place + 149) // 150 + 1] - means[place // 150 + 1]) AS edge
    FROM ranks
)
SELECT store_nbr, item_nbr, coalesce(mean, -1) AS av_sales,
       if(mean IS NULL, 75, greatest(count(*) FILTER (edge < mean) - 1, 0))::int AS bin
FROM pairs LEFT JOIN edges USING (store_nbr)
GROUP BY store_nbr, item_nbr, mean
