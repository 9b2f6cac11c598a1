-- Values outside the range with the same number of in-range values before them form one alert.
WITH long AS (
  SELECT sensor_id, ts, reading_id, batch_id, 'temperature' AS column_name, temperature AS v, temperature NOT BETWEEN 20 AND 25 AS outside FROM readings
  UNION ALL SELECT sensor_id, ts, reading_id, batch_id, 'humidity', humidity, humidity NOT BETWEEN 45 AND 75 FROM readings
  UNION ALL SELECT sensor_id, ts, reading_id, batch_id, 'calibration_hours', calibration_hours, calibration_hours > 168 FROM readings
  UNION ALL SELECT sensor_id, ts, reading_id, batch_id, 'battery', battery, battery < 50 FROM readings
), spells AS (
  SELECT *, count(*) FILTER (NOT outside) OVER (PARTITION BY sensor_id, column_name ORDER BY ts, reading_id, batch_id ROWS UNBOUNDED PRECEDING) AS spell,
         count(*) FILTER (NOT outside) OVER (PARTITION BY sensor_id, column_name) AS inside
  FROM long WHERE ts IS NOT NULL AND v IS NOT NULL
)
SELECT sensor_id, column_name, row_number() OVER (PARTITION BY sensor_id, column_name ORDER BY spell) AS alert, min(ts) AS start_ts, max(ts) AS end_ts,
       count(*) AS readings, min(v) AS min_value, max(v) AS max_value, spell = any_value(inside) AS is_open
FROM spells WHERE outside GROUP BY sensor_id, column_name, spell
