SELECT *, if(year(sale_date) = 2016 AND month(sale_date) = 8, 'holdout', 'train') AS dataset
FROM daily_sales
WHERE year(sale_date) > 2015 AND month(sale_date) BETWEEN 6 AND 9 AND isfinite(unit_sales) AND unit_sales >= 0
