-- with: meter_series
SELECT *,
       list_reverse(list(energy) OVER (PARTITION BY meter_id ORDER BY place
                                       ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)) AS lags
FROM meter_series QUALIFY place >= 7
