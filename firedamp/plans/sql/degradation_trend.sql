-- Unweighted line through the per-day gas means.
WITH p AS (
  SELECT calibration_days, avg(gas_ppm) AS gas_mean FROM readings WHERE calibration_days IS NOT NULL GROUP BY calibration_days
), f AS (
  SELECT CASE WHEN count(*) >= 2 AND var_pop(calibration_days) > 0 THEN regr_slope(gas_mean, calibration_days) END AS slope,
         CASE WHEN count(*) >= 2 AND var_pop(calibration_days) > 0 THEN regr_intercept(gas_mean, calibration_days) END AS intercept
  FROM p WHERE gas_mean IS NOT NULL
)
SELECT calibration_days, gas_mean, intercept + slope * calibration_days AS trend_value, slope, intercept FROM p CROSS JOIN f
