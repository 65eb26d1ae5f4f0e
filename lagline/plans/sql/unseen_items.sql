-- with: season_sales
SELECT item_nbr, id, sale_date, store_nbr, family, item_class, perishable
FROM forecast_requests LEFT JOIN catalog_items USING (item_nbr)
WHERE item_nbr NOT IN (SELECT item_nbr FROM season_sales WHERE dataset = 'train')
QUALIFY row_number() OVER (PARTITION BY item_nbr ORDER BY sale_date, id) = 1
