SELECT * FROM (
    SELECT reading_id, meter_id,
           lag(appliances) OVER along AS var1_lag1, lag(temperature) OVER along AS var2_lag1,
           appliances AS var1_t, temperature AS var2_t,
           lead(appliances) OVER along AS var1_lead1, lead(temperature) OVER along AS var2_lead1,
           lead(appliances, 2) OVER along AS var1_lead2, lead(temperature, 2) OVER along AS var2_lead2
    FROM (SELECT DISTINCT * FROM meter_readings)
    WINDOW along AS (PARTITION BY meter_id ORDER BY ts, reading_id)
) WHERE isfinite(COLUMNS('^var'))
