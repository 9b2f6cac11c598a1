-- Cells more than 3 population standard deviations from their column mean.
WITH l AS (SELECT reading_id, batch_id, sensor_id, n.column_name, n.value FROM readings, LATERAL (VALUES ('temperature', temperature), ('humidity', humidity), ('gas_ppm', gas_ppm), ('battery', battery)) n(column_name, value)),
s AS (SELECT column_name, avg(value) AS m, stddev_pop(value) AS sd FROM l GROUP BY column_name)
SELECT reading_id, batch_id, sensor_id, l.column_name, value, (value - m) / sd AS z
FROM l JOIN s ON s.column_name = l.column_name
WHERE value IS NOT NULL AND sd > 0 AND abs((value - m) / sd) > 3
