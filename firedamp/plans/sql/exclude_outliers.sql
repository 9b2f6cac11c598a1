-- Readings left after removing the predictor outlier union.
WITH l AS (SELECT reading_id, n.column_name, n.value FROM readings, LATERAL (VALUES ('temperature', temperature), ('humidity', humidity), ('calibration_hours', calibration_hours), ('battery', battery)) n(column_name, value)),
q AS (SELECT column_name, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM l GROUP BY column_name),
u AS (SELECT DISTINCT reading_id FROM l JOIN q ON q.column_name = l.column_name
      WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1))
SELECT * FROM readings WHERE reading_id NOT IN (SELECT reading_id FROM u)
