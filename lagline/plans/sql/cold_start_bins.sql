-- with: season_sales, item_sales_bins
WITH training AS (
    SELECT * FROM season_sales WHERE dataset = 'train'
), typical AS (
    SELECT store_nbr, family, item_class, perishable, count(*) AS category_rows, avg(bin) AS mean_bin
    FROM training JOIN item_sales_bins USING (store_nbr, item_nbr) LEFT JOIN catalog_items USING (item_nbr)
    GROUP BY ALL
), unseen AS (
    SELECT *
    FROM (SELECT store_nbr, item_nbr FROM forecast_requests EXCEPT SELECT store_nbr, item_nbr FROM training)
    LEFT JOIN catalog_items USING (item_nbr)
)
SELECT u.store_nbr, item_nbr, coalesce(category_rows, 0) AS category_rows, round_even(mean_bin, 0)::int AS bin
FROM unseen u LEFT JOIN typical t
  ON u.store_nbr = t.store_nbr AND u.family IS NOT DISTINCT FROM t.family
 AND u.item_class IS NOT DISTINCT FROM t.item_class AND u.perishable IS NOT DISTINCT FROM t.perishable
