-- with: lagged_series
SELECT reading_id, meter_id, ts, energy, lags FROM lagged_series
