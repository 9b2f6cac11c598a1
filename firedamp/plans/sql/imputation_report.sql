-- Missing counts before and after a mean imputation; complete columns omitted.
WITH c AS (
  SELECT 'temperature' AS column_name, count(*) FILTER (WHERE temperature IS NULL) AS b, CASE WHEN count(temperature) = 0 THEN count(*) ELSE 0 END AS a FROM readings
  UNION ALL SELECT 'humidity', count(*) FILTER (WHERE humidity IS NULL), CASE WHEN count(humidity) = 0 THEN count(*) ELSE 0 END FROM readings
  UNION ALL SELECT 'gas_ppm', count(*) FILTER (WHERE gas_ppm IS NULL), CASE WHEN count(gas_ppm) = 0 THEN count(*) ELSE 0 END FROM readings
  UNION ALL SELECT 'battery', count(*) FILTER (WHERE battery IS NULL), CASE WHEN count(battery) = 0 THEN count(*) ELSE 0 END FROM readings
)
SELECT column_name, 'mean' AS method, b AS initial_missing, a AS remaining_missing, b - a AS imputed_count FROM c WHERE b > 0
