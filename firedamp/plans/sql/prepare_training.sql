-- Readings cleaned for the linear model: median imputation, then median replacement of z-score outliers.
WITH m AS (SELECT median(temperature) AS t, median(humidity) AS h, median(gas_ppm) AS g, median(battery) AS b FROM readings),
i AS (
  SELECT reading_id, batch_id, sensor_id, ts, coalesce(temperature, t) AS temperature, coalesce(humidity, h) AS humidity,
         calibration_hours, calibration_days, coalesce(battery, b) AS battery, coalesce(gas_ppm, g) AS gas_ppm, note
  FROM readings CROSS JOIN m
),
s AS (
  SELECT avg(temperature) AS mt, stddev_pop(temperature) AS st, median(temperature) AS dt,
         avg(humidity) AS mh, stddev_pop(humidity) AS sh, median(humidity) AS dh,
         avg(gas_ppm) AS mg, stddev_pop(gas_ppm) AS sg, median(gas_ppm) AS dg,
         avg(battery) AS mb, stddev_pop(battery) AS sb, median(battery) AS db
  FROM i
)
SELECT reading_id, batch_id, sensor_id, ts,
       CASE WHEN st > 0 AND abs((temperature - mt) / st) > 3 THEN dt ELSE temperature END AS temperature,
       CASE WHEN sh > 0 AND abs((humidity - mh) / sh) > 3 THEN dh ELSE humidity END AS humidity,
       calibration_hours, calibration_days,
       CASE WHEN sb > 0 AND abs((battery - mb) / sb) > 3 THEN db ELSE battery END AS battery,
       CASE WHEN sg > 0 AND abs((gas_ppm - mg) / sg) > 3 THEN dg ELSE gas_ppm END AS gas_ppm, note
FROM i CROSS JOIN s
