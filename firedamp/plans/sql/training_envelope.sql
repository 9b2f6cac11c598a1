-- Temperature range and largest calibration age.
SELECT min(temperature) AS temperature_min, max(temperature) AS temperature_max,
       max(calibration_hours) AS calibration_max, count(*) AS rows
FROM readings
