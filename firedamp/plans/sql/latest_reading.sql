-- The last row of each sensor's series.
SELECT sensor_id, reading_id, batch_id, ts, temperature, humidity, calibration_hours, battery, gas_ppm
FROM readings WHERE ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, reading_id DESC, batch_id DESC) = 1
