-- Old and new values of each sensor, and of all sensors under a null id, one line per batch and reading.
WITH lines AS (
  SELECT DISTINCT ON (batch_id, reading_id) 0 AS side, * FROM readings
  UNION ALL SELECT DISTINCT ON (batch_id, reading_id) 1, * FROM later
), long AS (
  UNPIVOT (SELECT side, sensor_id, temperature, humidity, calibration_hours, battery, gas_ppm FROM lines)
  ON temperature, humidity, calibration_hours, battery, gas_ppm INTO NAME column_name VALUE v
), keyed AS (
  SELECT * FROM long UNION ALL SELECT side, NULL, column_name, v FROM long
), totals AS (
  SELECT sensor_id, column_name, count(*) FILTER (side = 0) AS o, count(*) FILTER (side = 1) AS n,
         min(v) FILTER (side = 0) AS low, max(v) FILTER (side = 0) AS high FROM keyed GROUP BY ALL
), steps AS (
  SELECT sensor_id, column_name, v, count(*) FILTER (side = 1) AS fresh,
         sum(count(*) FILTER (side = 0)) OVER w AS co, sum(count(*) FILTER (side = 1)) OVER w AS cn
  FROM keyed GROUP BY sensor_id, column_name, v WINDOW w AS (PARTITION BY sensor_id, column_name ORDER BY v)
), found AS (
  SELECT t.sensor_id, t.column_name, any_value(o) AS o, any_value(n) AS n, max(abs(co / nullif(o, 0) - cn / nullif(n, 0))) AS distance,
         coalesce(sum(fresh) FILTER (v < low OR v > high), 0) AS outside
  FROM totals t JOIN steps s ON t.column_name = s.column_name AND t.sensor_id IS NOT DISTINCT FROM s.sensor_id GROUP BY t.sensor_id, t.column_name
), every AS (
  SELECT sensor_id, column_name FROM (SELECT DISTINCT sensor_id FROM lines UNION ALL SELECT NULL),
         (VALUES ('temperature'), ('humidity'), ('calibration_hours'), ('battery'), ('gas_ppm')) m(column_name)
)
SELECT e.sensor_id, e.column_name, coalesce(o, 0) AS old_count, coalesce(n, 0) AS new_count, CASE WHEN o > 0 AND n > 0 THEN distance END AS distance,
       CASE WHEN o > 0 AND n > 0 THEN outside END::BIGINT AS outside
FROM every e LEFT JOIN found f ON e.column_name = f.column_name AND e.sensor_id IS NOT DISTINCT FROM f.sensor_id
