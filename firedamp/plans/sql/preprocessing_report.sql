-- Outlier, imputation and correction steps of each model's training run.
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
),
n AS (SELECT count(*) AS rows FROM readings),
l AS (SELECT n.column_name, n.value FROM readings, LATERAL (VALUES ('temperature', temperature), ('humidity', humidity), ('gas_ppm', gas_ppm), ('battery', battery)) n(column_name, value)),
z AS (SELECT column_name, avg(value) AS m, stddev_pop(value) AS sd FROM l GROUP BY column_name),
o AS (
  SELECT l.column_name, count(*) FILTER (WHERE value IS NOT NULL AND sd > 0 AND abs((value - m) / sd) > 3) AS cnt
  FROM l JOIN z ON z.column_name = l.column_name GROUP BY l.column_name
),
imp AS (
  SELECT 'temperature' AS column_name, count(*) FILTER (WHERE temperature IS NULL) AS cnt FROM readings
  UNION ALL SELECT 'humidity', count(*) FILTER (WHERE humidity IS NULL) FROM readings
  UNION ALL SELECT 'gas_ppm', count(*) FILTER (WHERE gas_ppm IS NULL) FROM readings
  UNION ALL SELECT 'battery', count(*) FILTER (WHERE battery IS NULL) FROM readings
),
c AS (
  SELECT 'temperature' AS column_name, count(*) FILTER (WHERE st > 0 AND abs((temperature - mt) / st) > 3) AS cnt FROM i CROSS JOIN s
  UNION ALL SELECT 'humidity', count(*) FILTER (WHERE sh > 0 AND abs((humidity - mh) / sh) > 3) FROM i CROSS JOIN s
  UNION ALL SELECT 'gas_ppm', count(*) FILTER (WHERE sg > 0 AND abs((gas_ppm - mg) / sg) > 3) FROM i CROSS JOIN s
  UNION ALL SELECT 'battery', count(*) FILTER (WHERE sb > 0 AND abs((battery - mb) / sb) > 3) FROM i CROSS JOIN s
)
SELECT mm.model, 'outliers' AS stage, o.column_name, NULL::VARCHAR AS method, o.cnt AS count, 100.0 * o.cnt / n.rows AS percent
FROM o CROSS JOIN n CROSS JOIN (VALUES ('linear'), ('forest'), ('boosted'), ('seasonal')) mm(model)
UNION ALL
SELECT 'linear', 'imputation', column_name, 'median', cnt, 100.0 * cnt / n.rows FROM imp CROSS JOIN n WHERE cnt > 0
UNION ALL
SELECT 'linear', 'correction', column_name, 'median', cnt, 100.0 * cnt / n.rows FROM c CROSS JOIN n WHERE cnt > 0
