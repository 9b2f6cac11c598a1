-- Exact description of each numeric readings column.
WITH l AS (
  SELECT 'temperature' AS column_name, temperature AS v FROM readings
  UNION ALL SELECT 'humidity', humidity FROM readings
  UNION ALL SELECT 'calibration_hours', calibration_hours FROM readings
  UNION ALL SELECT 'calibration_days', calibration_days FROM readings
  UNION ALL SELECT 'battery', battery FROM readings
  UNION ALL SELECT 'gas_ppm', gas_ppm FROM readings
)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max, count(*) AS total_rows
FROM l GROUP BY column_name
