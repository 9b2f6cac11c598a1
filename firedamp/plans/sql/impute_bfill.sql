-- Readings with missing measures filled along each sensor's series (bfill).
SELECT reading_id, batch_id, sensor_id, ts,
       coalesce(temperature, first_value(temperature IGNORE NULLS) OVER w) AS temperature,
       coalesce(humidity, first_value(humidity IGNORE NULLS) OVER w) AS humidity,
       calibration_hours, calibration_days,
       coalesce(battery, first_value(battery IGNORE NULLS) OVER w) AS battery,
       coalesce(gas_ppm, first_value(gas_ppm IGNORE NULLS) OVER w) AS gas_ppm, note
FROM readings WHERE ts IS NOT NULL
WINDOW w AS (PARTITION BY sensor_id ORDER BY ts, reading_id, batch_id ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
UNION ALL
SELECT * FROM readings WHERE ts IS NULL
