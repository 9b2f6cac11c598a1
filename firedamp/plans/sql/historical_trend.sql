-- Mean change of gas between consecutive readings of each sensor.
WITH d AS (
  SELECT sensor_id, gas_ppm - lag(gas_ppm) OVER (PARTITION BY sensor_id ORDER BY ts, reading_id, batch_id) AS diff
  FROM readings WHERE ts IS NOT NULL
)
SELECT sensor_id, count(*) AS rows, CASE WHEN count(*) <= 24 THEN 0.0 ELSE avg(diff) END AS trend FROM d GROUP BY sensor_id
