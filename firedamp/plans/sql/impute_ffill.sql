-- Readings with missing measures filled along each sensor's series (ffill).
SELECT reading_id, batch_id, sensor_id, ts,
       coalesce(temperature, last_value(temperature IGNORE NULLS) OVER w) AS temperature,
       coalesce(humidity, last_value(humidity IGNORE NULLS) OVER w) AS humidity,
       calibration_hours, calibration_days,
       coalesce(battery, last_value(battery IGNORE NULLS) OVER w) AS battery,
       coalesce(gas_ppm, last_value(gas_ppm IGNORE NULLS) OVER w) AS gas_ppm, note
FROM readings WHERE ts IS NOT NULL
WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, reading_id, batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
UNION ALL
SELECT * FROM readings WHERE ts IS NULL
