-- Gas per battery band, with the battery-gas correlation graded on every row.
WITH b AS (
  SELECT *, CASE WHEN battery >= 0 AND battery <= 20 THEN 1
                 WHEN battery > 20 AND battery <= 40 THEN 2
                 WHEN battery > 40 AND battery <= 60 THEN 3
                 WHEN battery > 60 AND battery <= 80 THEN 4
                 WHEN battery > 80 AND battery <= 100 THEN 5 END AS band_index
  FROM readings
), s AS (
  SELECT band_index, count(gas_ppm) AS gas_count, avg(gas_ppm / 10000.0) AS gas_mean,
         stddev_samp(gas_ppm / 10000.0) AS gas_std, avg(temperature) AS temperature_mean,
         avg(humidity) AS humidity_mean
  FROM b WHERE band_index IS NOT NULL GROUP BY band_index
), r AS (
  SELECT regr_sxy(battery, gas_ppm) / nullif(sqrt(regr_sxx(battery, gas_ppm) * regr_syy(battery, gas_ppm)), 0) AS r
  FROM readings
), bands AS (
  SELECT * FROM (VALUES (1, '0-20%'), (2, '20-40%'), (3, '40-60%'), (4, '60-80%'), (5, '80-100%')) t(band_index, battery_range)
)
SELECT bands.band_index::INTEGER AS band_index, battery_range, coalesce(gas_count, 0)::BIGINT AS gas_count,
       gas_mean, gas_std, temperature_mean, humidity_mean, r.r AS battery_gas_r,
       CASE WHEN abs(r.r) < 0.1 THEN 'negligible' WHEN abs(r.r) < 0.3 THEN 'weak' WHEN abs(r.r) < 0.5 THEN 'moderate'
            WHEN abs(r.r) < 0.7 THEN 'strong' WHEN r.r IS NOT NULL THEN 'very_strong' END AS strength,
       CASE WHEN r.r IS NULL OR abs(r.r) < 0.1 THEN NULL WHEN r.r > 0 THEN 'positive' ELSE 'negative' END AS direction
FROM bands CROSS JOIN r LEFT JOIN s ON s.band_index = bands.band_index
