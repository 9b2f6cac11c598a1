-- Hourly steps of every valid order.
WITH o AS (SELECT DISTINCT * FROM forecast_orders),
l AS (
  SELECT sensor_id, ts AS lts, temperature AS lt, humidity AS lh, calibration_hours AS lc, battery AS lb FROM readings WHERE ts IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, reading_id DESC, batch_id DESC) = 1
),
j AS (
  SELECT o.*, l.lts, l.lt, l.lh, l.lc, l.lb, l.sensor_id IS NOT NULL AS has_latest,
         coalesce(hours, CASE WHEN model IN ('boosted', 'seasonal') THEN 24 END) AS st,
         temperatura IS NOT NULL AND humedad IS NOT NULL AND tiempo_calibracion IS NOT NULL AND nivel_bateria IS NOT NULL AS sup
  FROM o LEFT JOIN l ON l.sensor_id = o.sensor_id
),
s AS (
  SELECT *, CASE WHEN model NOT IN ('linear', 'forest', 'boosted', 'seasonal') THEN 'invalid_model'
                 WHEN st IS NULL OR st < 1 THEN 'invalid_hours'
                 WHEN NOT sup AND NOT has_latest THEN 'no_readings'
                 WHEN NOT sup AND (lt IS NULL OR lh IS NULL OR lc IS NULL OR lb IS NULL) THEN 'incomplete_origin'
                 ELSE 'ok' END AS status
  FROM j
),
origins AS (
  SELECT order_id, sensor_id, model, st::INTEGER AS steps, status,
         CASE WHEN status = 'ok' THEN CASE WHEN sup THEN 'supplied' ELSE 'latest' END END AS source,
         CASE WHEN status = 'ok' THEN as_of END AS origin_ts,
         CASE WHEN status = 'ok' THEN CASE WHEN sup THEN temperatura ELSE floor(100 * greatest(0, least(49, lt)) + 0.5 + 1e-6) / 100 END END AS temperature,
         CASE WHEN status = 'ok' THEN CASE WHEN sup THEN humedad ELSE floor(100 * greatest(61, least(95, lh)) + 0.5 + 1e-6) / 100 END END AS humidity,
         CASE WHEN status = 'ok' THEN CASE WHEN sup THEN tiempo_calibracion ELSE floor(100 * least(719, lc + (epoch_us(as_of) - epoch_us(lts)) / 3.6e9) + 0.5 + 1e-6) / 100 END END AS calibration_hours,
         CASE WHEN status = 'ok' THEN CASE WHEN sup THEN nivel_bateria ELSE floor(100 * greatest(10, least(100, lb - 0.2)) + 0.5 + 1e-6) / 100 END END AS battery
  FROM s
),
grid AS (
  SELECT order_id, sensor_id, model, steps, origin_ts, temperature AS t0, humidity AS h0, calibration_hours AS c0, battery AS b0,
         k::INTEGER AS step, origin_ts + to_hours(k + 1) AS step_ts, hour(origin_ts + to_hours(k + 1)) AS hod
  FROM origins, range(0, 720) r(k) WHERE status = 'ok' AND k < steps
)
SELECT order_id, step, step_ts, hod::INTEGER AS hour_of_day, sin(pi() * hod / 12) AS cycle, hod BETWEEN 0 AND 6 AS night FROM grid
