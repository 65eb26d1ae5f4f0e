-- with: sales_and_requests
SELECT dataset, id, item_nbr, (isodow(sale_date) - 1)::int AS weekday,
       avg(unit_sales) FILTER (dataset = 'train') OVER alike AS av_sales,
       count(*) FILTER (dataset = 'train') OVER alike AS support
FROM sales_and_requests
WINDOW alike AS (PARTITION BY item_nbr, isodow(sale_date))
