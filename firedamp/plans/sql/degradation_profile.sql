-- Gas per distinct fractional calibration day, in ppm.
SELECT calibration_days, avg(gas_ppm) AS gas_mean, stddev_samp(gas_ppm) AS gas_std, count(gas_ppm) AS gas_count
FROM readings WHERE calibration_days IS NOT NULL GROUP BY calibration_days
