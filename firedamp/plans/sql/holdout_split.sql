-- Every reading tagged train or test from a hash of the seed and its id.
SELECT reading_id, batch_id, sensor_id, ts, temperature, humidity, calibration_hours, battery, gas_ppm,
       CASE WHEN substring(md5('42:' || CAST(reading_id AS VARCHAR)), 1, 8) < '33333333' THEN 'test' ELSE 'train' END AS split
FROM readings
