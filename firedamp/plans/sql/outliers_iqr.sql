-- Cells strictly outside their column's interquartile fences.
WITH l AS (SELECT reading_id, batch_id, sensor_id, n.column_name, n.value FROM readings, LATERAL (VALUES ('temperature', temperature), ('humidity', humidity), ('calibration_hours', calibration_hours), ('battery', battery), ('gas_ppm', gas_ppm)) n(column_name, value)),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM l GROUP BY column_name),
f AS (SELECT column_name, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper FROM q)
SELECT reading_id, batch_id, sensor_id, l.column_name, value, lower, upper
FROM l JOIN f ON f.column_name = l.column_name WHERE value < lower OR value > upper
