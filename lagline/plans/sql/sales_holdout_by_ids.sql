-- with: retail_prepare
SELECT * EXCLUDE (dataset),
       if(id IN (SELECT id FROM daily_sales WHERE year(sale_date) = 2016 AND month(sale_date) = 8),
          'holdout', 'train') AS split
FROM retail_prepare WHERE dataset = 'train'
