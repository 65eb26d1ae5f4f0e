WITH points AS (
    SELECT meter_id, temperature AS x, appliances AS y,
           row_number() OVER (PARTITION BY meter_id ORDER BY ts, reading_id)
               <= count(*) OVER (PARTITION BY meter_id) * 4 // 5 AS is_train
    FROM (SELECT DISTINCT * FROM meter_readings WHERE isfinite(appliances) AND isfinite(temperature))
), lines AS (
    SELECT meter_id, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
    FROM points WHERE is_train GROUP BY ALL HAVING min(x) < max(x)
)
SELECT meter_id, count(*) FILTER (is_train) AS train_rows, count(*) FILTER (NOT is_train) AS eval_rows,
       slope, intercept,
       avg(pow(y - slope * x - intercept, 2)) FILTER (is_train) AS train_mse,
       avg(pow(y - slope * x - intercept, 2)) FILTER (NOT is_train) AS eval_mse
FROM points LEFT JOIN lines USING (meter_id) GROUP BY ALL
