-- with: lagged_series
SELECT reading_id, meter_id, ts, energy, month(ts)::int AS "month", day(ts)::int AS "day",
       (isodow(ts) - 1)::int AS weekday, hour(ts)::int AS "hour", minute(ts)::int AS "minutes",
       lags[1] AS prev_energy1, lags[2] AS prev_energy2, lags[3] AS prev_energy3, lags[4] AS prev_energy4,
       lags[5] AS prev_energy5, lags[6] AS prev_energy6, lags[7] AS prev_energy7
FROM lagged_series
