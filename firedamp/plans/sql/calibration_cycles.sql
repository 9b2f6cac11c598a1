-- A cycle starts at each sensor's first row and wherever the hours since calibration fall.
WITH steps AS (
  SELECT *, coalesce(calibration_hours < lag(calibration_hours) OVER s, true)::INT AS starts
  FROM readings WHERE ts IS NOT NULL AND calibration_hours IS NOT NULL
  WINDOW s AS (PARTITION BY sensor_id ORDER BY ts, reading_id, batch_id)
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY sensor_id ORDER BY ts, reading_id, batch_id ROWS UNBOUNDED PRECEDING)::BIGINT AS cycle FROM steps
)
SELECT sensor_id, cycle, min(ts) AS start_ts, max(ts) AS end_ts, max(calibration_hours) AS hours_reached, count(*) AS readings,
       avg(gas_ppm) AS gas_mean,
       CASE WHEN count(DISTINCT calibration_days) FILTER (gas_ppm IS NOT NULL) > 1 THEN regr_slope(gas_ppm, calibration_days) END AS slope
FROM numbered GROUP BY sensor_id, cycle
