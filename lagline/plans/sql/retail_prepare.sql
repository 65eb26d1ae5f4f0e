-- with: sales_and_requests
WITH items AS (
    SELECT * REPLACE (if(family IS NULL, NULL, dense_rank() OVER (ORDER BY family NULLS LAST) - 1) AS family)
    FROM catalog_items
), stores AS (
    SELECT * REPLACE (
        if(city IS NULL, NULL, dense_rank() OVER (ORDER BY city NULLS LAST) - 1) AS city,
        if(province IS NULL, NULL, dense_rank() OVER (ORDER BY province NULLS LAST) - 1) AS province,
        if(store_type IS NULL, NULL, dense_rank() OVER (ORDER BY store_type NULLS LAST) - 1) AS store_type)
    FROM store_sites
)
SELECT if(dataset = 'test', 'test', 'train') AS dataset, id, sale_date, store_nbr, item_nbr, unit_sales,
       CASE onpromotion WHEN 'True' THEN 1 WHEN 'False' THEN 0 ELSE -1 END AS onpromotion,
       coalesce(family, -1)::int AS family,
       coalesce(item_class, -1) AS item_class,
       (CASE perishable WHEN 0 THEN 1 WHEN 1 THEN 1.25 ELSE -1 END)::double AS perishable,
       coalesce(city, -1)::int AS city,
       coalesce(province, -1)::int AS province,
       coalesce(store_type, -1)::int AS store_type,
       coalesce(store_cluster, -1) AS store_cluster,
       CASE transferred WHEN 'True' THEN 1 WHEN 'False' THEN 0 ELSE -1 END AS transferred,
       year(sale_date)::int AS yea, month(sale_date)::int AS mon, day(sale_date)::int AS "day",
       (isodow(sale_date) - 1)::int AS weekday,
       least(day(sale_date) - 1, abs(15 - day(sale_date)), 31 - day(sale_date))::int AS payday
FROM sales_and_requests
LEFT JOIN items USING (item_nbr)
LEFT JOIN stores USING (store_nbr)
LEFT JOIN holiday_events ON holiday_date = sale_date
