-- Mean change of gas across each sensor's last 24 readings.
WITH r AS (
  SELECT sensor_id, gas_ppm, ts, reading_id, batch_id,
         row_number() OVER (PARTITION BY sensor_id ORDER BY ts DESC, reading_id DESC, batch_id DESC) AS rn,
         count(*) OVER (PARTITION BY sensor_id) AS n
  FROM readings WHERE ts IS NOT NULL
), d AS (
  SELECT sensor_id, n, gas_ppm - lag(gas_ppm) OVER (PARTITION BY sensor_id ORDER BY ts, reading_id, batch_id) AS diff
  FROM r WHERE rn <= 24
)
SELECT sensor_id, max(n) AS rows, CASE WHEN max(n) <= 24 THEN 0.0 ELSE avg(diff) END AS trend FROM d GROUP BY sensor_id
