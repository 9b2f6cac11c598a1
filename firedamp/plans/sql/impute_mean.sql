-- Readings with missing measures filled by the column mean.
WITH s AS (SELECT avg(temperature) AS t, avg(humidity) AS h, avg(gas_ppm) AS g, avg(battery) AS b FROM readings)
SELECT reading_id, batch_id, sensor_id, ts, coalesce(temperature, t) AS temperature, coalesce(humidity, h) AS humidity,
       calibration_hours, calibration_days, coalesce(battery, b) AS battery, coalesce(gas_ppm, g) AS gas_ppm, note
FROM readings CROSS JOIN s
