-- with: lagged_series
WITH cells AS (
    SELECT reading_id, meter_id, ts, place - 7 < (n - 7) * 4 // 5 AS is_train,
           unnest(range(8)) AS back, unnest([energy] || lags) AS x
    FROM lagged_series WHERE (n - 7) * 4 // 5 > 0
), moments AS (
    SELECT meter_id, back, avg(x) AS mean, if(min(x) = max(x), 1, stddev_pop(x)) AS deviation
    FROM cells WHERE is_train GROUP BY ALL
), scaled AS (
    SELECT reading_id, meter_id, ts, is_train, list((x - mean) / deviation ORDER BY back) AS z
    FROM cells JOIN moments USING (meter_id, back) GROUP BY ALL
)
SELECT reading_id, meter_id, if(is_train, 'train', 'test') AS split, z[1] AS label,
       [(v = month(ts))::double FOR v IN range(1, 13)] || [(v = day(ts))::double FOR v IN range(1, 32)]
       || [(v = isodow(ts))::double FOR v IN range(1, 8)] || [(v = hour(ts))::double FOR v IN range(24)]
       || [(v = minute(ts) // 10)::double FOR v IN range(6)] || z[2:] AS features
FROM scaled
