-- with: meter_series
SELECT meter_id, n - 50 AS train_values, min(ts) FILTER (place >= n - 50) AS holdout_ts,
       list(energy ORDER BY place)[:50] AS inputs, list(energy ORDER BY place)[2:] AS targets
FROM meter_series WHERE n >= 51 AND place >= n - 51 GROUP BY meter_id, n
