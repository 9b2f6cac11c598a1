-- Drift line of every sensor.
WITH p AS (
  SELECT sensor_id, calibration_days, avg(gas_ppm) AS gas_mean FROM readings
  WHERE calibration_days IS NOT NULL GROUP BY sensor_id, calibration_days
), f AS (
  SELECT sensor_id, count(*) AS points,
         CASE WHEN count(*) >= 2 AND var_pop(calibration_days) > 0 THEN regr_slope(gas_mean, calibration_days) END AS slope,
         CASE WHEN count(*) >= 2 AND var_pop(calibration_days) > 0 THEN regr_intercept(gas_mean, calibration_days) END AS intercept
  FROM p WHERE gas_mean IS NOT NULL GROUP BY sensor_id
), n AS (SELECT sensor_id, count(*) AS readings FROM readings GROUP BY sensor_id)
SELECT n.sensor_id, coalesce(points, 0) AS points, readings, slope, intercept FROM n LEFT JOIN f ON f.sensor_id = n.sensor_id
