-- Readings with missing measures filled by the column median.
WITH s AS (SELECT median(temperature) AS t, median(humidity) AS h, median(gas_ppm) AS g, median(battery) AS b FROM readings)
SELECT reading_id, batch_id, sensor_id, ts, coalesce(temperature, t) AS temperature, coalesce(humidity, h) AS humidity,
       calibration_hours, calibration_days, coalesce(battery, b) AS battery, coalesce(gas_ppm, g) AS gas_ppm, note
FROM readings CROSS JOIN s
