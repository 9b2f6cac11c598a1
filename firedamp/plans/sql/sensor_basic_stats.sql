-- Exact description of each sensor's five measures.
WITH l AS (
  SELECT sensor_id, 'temperature' AS column_name, temperature AS v FROM readings
  UNION ALL SELECT sensor_id, 'humidity', humidity FROM readings
  UNION ALL SELECT sensor_id, 'calibration_hours', calibration_hours FROM readings
  UNION ALL SELECT sensor_id, 'battery', battery FROM readings
  UNION ALL SELECT sensor_id, 'gas_ppm', gas_ppm FROM readings
)
SELECT sensor_id, column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max, count(*) AS rows
FROM l GROUP BY sensor_id, column_name
