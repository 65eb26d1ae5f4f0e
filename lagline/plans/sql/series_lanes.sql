-- with: meter_series
SELECT meter_id, slice_no, list(piece ORDER BY lane) AS lanes
FROM (
    SELECT meter_id, place // (n // 5) AS lane, place % (n // 5) // 15 AS slice_no, list(energy ORDER BY place) AS piece
    FROM meter_series WHERE n >= 5 GROUP BY ALL
)
WHERE lane < 5 AND len(piece) = 15 GROUP BY ALL
