-- with: season_sales
SELECT * FROM season_sales
UNION ALL BY NAME
SELECT *, 'test' AS dataset FROM forecast_requests
