WITH joined AS (
    SELECT * REPLACE (if(isnan(unit_sales), NULL, unit_sales) AS unit_sales)
    FROM (SELECT *, 'train' AS dataset FROM daily_sales
          UNION ALL BY NAME SELECT *, 'test' AS dataset FROM forecast_requests)
    LEFT JOIN catalog_items USING (item_nbr)
    LEFT JOIN store_sites USING (store_nbr)
), counts AS (
    SELECT dataset, count(*) AS total_rows, count(COLUMNS(* EXCLUDE dataset)) FROM joined GROUP BY dataset
)
SELECT dataset, column_name, total_rows, total_rows - present AS missing
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (dataset, total_rows)) INTO NAME column_name VALUE present)
WHERE (dataset, column_name) != ('test', 'unit_sales')
