-- Gas per sensor and clock hour over distinct readings.
SELECT sensor_id, date_trunc('hour', ts) AS hour_ts, count(*) AS readings, avg(gas_ppm) AS gas_mean, min(gas_ppm) AS gas_min, max(gas_ppm) AS gas_max
FROM (SELECT DISTINCT sensor_id, reading_id, ts, gas_ppm FROM readings WHERE ts IS NOT NULL AND gas_ppm IS NOT NULL)
GROUP BY sensor_id, date_trunc('hour', ts)
