-- Flag counts and statistics of the z-score rule per column.
WITH l AS (SELECT n.column_name, n.value FROM readings, LATERAL (VALUES ('temperature', temperature), ('humidity', humidity), ('gas_ppm', gas_ppm), ('battery', battery)) n(column_name, value)),
s AS (SELECT column_name, avg(value) AS m, stddev_pop(value) AS sd FROM l GROUP BY column_name)
SELECT l.column_name,
       count(*) FILTER (WHERE value IS NOT NULL AND sd > 0 AND abs((value - m) / sd) > 3) AS outlier_count,
       100.0 * count(*) FILTER (WHERE value IS NOT NULL AND sd > 0 AND abs((value - m) / sd) > 3) / count(*) AS outlier_percent,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min, max(value) AS max
FROM l JOIN s ON s.column_name = l.column_name GROUP BY l.column_name
