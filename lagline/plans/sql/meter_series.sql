SELECT reading_id, meter_id, ts, appliances AS energy,
       row_number() OVER (PARTITION BY meter_id ORDER BY ts, reading_id) - 1 AS place,
       count(*) OVER (PARTITION BY meter_id) AS n
FROM (SELECT DISTINCT * FROM meter_readings WHERE isfinite(appliances))
