-- with: meter_series
WITH spreads AS (
    SELECT meter_id, avg(energy) AS mean, stddev_pop(energy) AS deviation, min(energy) AS low, max(energy) AS high
    FROM meter_series GROUP BY ALL HAVING low < high
)
SELECT reading_id, meter_id, (energy - mean) / deviation AS zscore, (energy - low) / (high - low) AS minmax,
       if(low < high, energy, NULL) AS from_zscore, if(low < high, energy, NULL) AS from_minmax
FROM meter_series LEFT JOIN spreads USING (meter_id)
