-- Readings with z-score outliers corrected by the trim rule.
WITH s AS (SELECT
  avg(temperature) AS m_temperature, stddev_pop(temperature) AS s_temperature, quantile_cont(temperature, 0.25) - 1.5 * (quantile_cont(temperature, 0.75) - quantile_cont(temperature, 0.25)) AS lo_temperature, quantile_cont(temperature, 0.75) + 1.5 * (quantile_cont(temperature, 0.75) - quantile_cont(temperature, 0.25)) AS hi_temperature,
  avg(humidity) AS m_humidity, stddev_pop(humidity) AS s_humidity, quantile_cont(humidity, 0.25) - 1.5 * (quantile_cont(humidity, 0.75) - quantile_cont(humidity, 0.25)) AS lo_humidity, quantile_cont(humidity, 0.75) + 1.5 * (quantile_cont(humidity, 0.75) - quantile_cont(humidity, 0.25)) AS hi_humidity,
  avg(gas_ppm) AS m_gas_ppm, stddev_pop(gas_ppm) AS s_gas_ppm, quantile_cont(gas_ppm, 0.25) - 1.5 * (quantile_cont(gas_ppm, 0.75) - quantile_cont(gas_ppm, 0.25)) AS lo_gas_ppm, quantile_cont(gas_ppm, 0.75) + 1.5 * (quantile_cont(gas_ppm, 0.75) - quantile_cont(gas_ppm, 0.25)) AS hi_gas_ppm,
  avg(battery) AS m_battery, stddev_pop(battery) AS s_battery, quantile_cont(battery, 0.25) - 1.5 * (quantile_cont(battery, 0.75) - quantile_cont(battery, 0.25)) AS lo_battery, quantile_cont(battery, 0.75) + 1.5 * (quantile_cont(battery, 0.75) - quantile_cont(battery, 0.25)) AS hi_battery
FROM readings)
SELECT reading_id, batch_id, sensor_id, ts,
  CASE WHEN temperature IS NOT NULL AND s_temperature > 0 AND abs((temperature - m_temperature) / s_temperature) > 3 THEN greatest(lo_temperature, least(hi_temperature, temperature)) ELSE temperature END AS temperature,
  CASE WHEN humidity IS NOT NULL AND s_humidity > 0 AND abs((humidity - m_humidity) / s_humidity) > 3 THEN greatest(lo_humidity, least(hi_humidity, humidity)) ELSE humidity END AS humidity,
  calibration_hours, calibration_days,
  CASE WHEN battery IS NOT NULL AND s_battery > 0 AND abs((battery - m_battery) / s_battery) > 3 THEN greatest(lo_battery, least(hi_battery, battery)) ELSE battery END AS battery,
  CASE WHEN gas_ppm IS NOT NULL AND s_gas_ppm > 0 AND abs((gas_ppm - m_gas_ppm) / s_gas_ppm) > 3 THEN greatest(lo_gas_ppm, least(hi_gas_ppm, gas_ppm)) ELSE gas_ppm END AS gas_ppm,
  note
FROM readings CROSS JOIN s
