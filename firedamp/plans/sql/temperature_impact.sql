-- Gas per equal-width temperature band between the lowest and highest temperature.
WITH bd AS (
  SELECT min(temperature) AS lo, max(temperature) AS hi, (max(temperature) - min(temperature)) / 5.0 AS w,
         CASE WHEN max(temperature) = min(temperature) THEN 1 ELSE 5 END AS nb,
         regr_sxy(temperature, gas_ppm) / nullif(sqrt(regr_sxx(temperature, gas_ppm) * regr_syy(temperature, gas_ppm)), 0) AS r
  FROM readings
), b AS (
  SELECT readings.*, CASE WHEN nb = 1 THEN 1 WHEN temperature <= lo + 1 * w THEN 1 WHEN temperature <= lo + 2 * w THEN 2
                          WHEN temperature <= lo + 3 * w THEN 3 WHEN temperature <= lo + 4 * w THEN 4 ELSE 5 END AS band_index
  FROM readings CROSS JOIN bd WHERE temperature IS NOT NULL
), s AS (
  SELECT band_index, count(gas_ppm) AS gas_count, avg(gas_ppm / 10000.0) AS gas_mean,
         stddev_samp(gas_ppm / 10000.0) AS gas_std, avg(battery) AS battery_mean, avg(humidity) AS humidity_mean
  FROM b GROUP BY band_index
), f AS (
  SELECT k AS band_index, lo + (k - 1) * w AS lower, CASE WHEN k = nb THEN hi ELSE lo + k * w END AS upper, r
  FROM bd, range(1, 6) t(k) WHERE k <= nb AND lo IS NOT NULL
)
SELECT f.band_index::INTEGER AS band_index,
       printf('%.1f', lower + 0.0) || '-' || printf('%.1f', upper + 0.0) || '°C' AS label, lower, upper,
       coalesce(gas_count, 0)::BIGINT AS gas_count, gas_mean, gas_std, battery_mean, humidity_mean, r AS temperature_gas_r,
       CASE WHEN abs(r) < 0.1 THEN 'negligible' WHEN abs(r) < 0.3 THEN 'weak' WHEN abs(r) < 0.5 THEN 'moderate'
            WHEN abs(r) < 0.7 THEN 'strong' WHEN r IS NOT NULL THEN 'very_strong' END AS strength,
       CASE WHEN r IS NULL OR abs(r) < 0.1 THEN NULL WHEN r > 0 THEN 'positive' ELSE 'negative' END AS direction
FROM f LEFT JOIN s ON s.band_index = f.band_index
