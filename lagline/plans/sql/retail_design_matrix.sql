-- with: retail_prepare, item_sales_bins
WITH layouts AS (
    SELECT store_nbr, list_sort(list(DISTINCT weekday)) AS weekdays, list_sort(list(DISTINCT mon)) AS mons,
           list_sort(list(DISTINCT yea)) AS yeas
    FROM retail_prepare GROUP BY ALL
)
SELECT if(dataset = 'train' AND yea = 2016 AND mon = 8, 'holdout', dataset) AS dataset, id, store_nbr,
       unit_sales AS label,
       [onpromotion, family, item_class, perishable, city, province, store_type, store_cluster, transferred, "day",
        payday, av_sales, bin]
       || [(v = weekday)::double FOR v IN weekdays]
       || [(v = mon)::double FOR v IN mons]
       || [(v = yea)::double FOR v IN yeas] AS features
FROM (SELECT * FROM retail_prepare QUALIFY row_number() OVER (PARTITION BY dataset, id ORDER BY transferred) = 1)
JOIN item_sales_bins USING (store_nbr, item_nbr)
JOIN layouts USING (store_nbr)
