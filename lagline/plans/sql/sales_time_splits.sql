SELECT id, sale_date,
       if(100 * (sale_date - min(sale_date) OVER ()) <= 95 * (max(sale_date) OVER () - min(sale_date) OVER ()),
          'train', 'test') AS by_date,
       if(year(sale_date) = 2016 AND month(sale_date) = 8, 'test', 'train') AS by_month
FROM daily_sales
