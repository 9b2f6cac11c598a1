-- Count and ranges of the battery-gas pairs.
SELECT count(*) AS pairs, min(battery) AS battery_min, max(battery) AS battery_max,
       min(gas_ppm) AS gas_min_ppm, max(gas_ppm) AS gas_max_ppm
FROM readings WHERE battery IS NOT NULL AND gas_ppm IS NOT NULL
