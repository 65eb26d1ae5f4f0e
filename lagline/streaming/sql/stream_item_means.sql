-- with: season_sales
SELECT store_nbr, item_nbr, count(*) AS n_rows, avg(unit_sales) AS av_sales, max(sale_date) AS last_date
FROM season_sales GROUP BY ALL
