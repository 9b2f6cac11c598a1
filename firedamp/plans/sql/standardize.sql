-- The four predictors of every reading, centred and scaled by mean and population std.
WITH s AS (
  SELECT avg(temperature) AS mt, stddev_pop(temperature) AS st, avg(humidity) AS mh, stddev_pop(humidity) AS sh,
         avg(calibration_hours) AS mc, stddev_pop(calibration_hours) AS sc, avg(battery) AS mb, stddev_pop(battery) AS sb
  FROM readings
)
SELECT reading_id, batch_id, sensor_id,
       CASE WHEN st > 0 THEN (temperature - mt) / st ELSE temperature - mt END AS temperature_z,
       CASE WHEN sh > 0 THEN (humidity - mh) / sh ELSE humidity - mh END AS humidity_z,
       CASE WHEN sc > 0 THEN (calibration_hours - mc) / sc ELSE calibration_hours - mc END AS calibration_z,
       CASE WHEN sb > 0 THEN (battery - mb) / sb ELSE battery - mb END AS battery_z
FROM readings CROSS JOIN s
