-- with: meter_series
SELECT meter_id, place AS window_no, lead(ts, 15) OVER along AS target_ts,
       list(energy) OVER (along ROWS BETWEEN CURRENT ROW AND 14 FOLLOWING) AS inputs,
       list(energy) OVER (along ROWS BETWEEN 15 FOLLOWING AND 19 FOLLOWING) AS targets
FROM meter_series
WINDOW along AS (PARTITION BY meter_id ORDER BY place)
QUALIFY place + 20 <= n
