-- with: meter_series
SELECT meter_id, place // 50 AS chunk_no, min(ts) AS start_ts,
       list(energy ORDER BY place) AS inputs, list(target ORDER BY place) AS targets
FROM (SELECT *, lead(energy) OVER (PARTITION BY meter_id ORDER BY place) AS target FROM meter_series)
GROUP BY ALL HAVING count(target) = 50
