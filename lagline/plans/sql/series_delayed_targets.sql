-- with: meter_series
SELECT reading_id, meter_id, place AS "position", energy, lag(energy, 3, 0) OVER along AS echo,
       coalesce(lag(energy) OVER along, arg_max(energy, place) OVER (PARTITION BY meter_id)) AS circular
FROM meter_series
WINDOW along AS (PARTITION BY meter_id ORDER BY place)
