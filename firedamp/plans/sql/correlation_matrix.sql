-- Pearson r and pair count of every ordered pair of measures.
WITH l AS (
  SELECT a.name AS var_a, b.name AS var_b, a.v AS x, b.v AS y
  FROM (SELECT row_number() OVER () AS rid, * FROM readings) r,
       LATERAL (VALUES ('temperature', r.temperature), ('humidity', r.humidity), ('calibration_hours', r.calibration_hours),
                       ('gas_ppm', r.gas_ppm), ('battery', r.battery)) a(name, v),
       LATERAL (VALUES ('temperature', r.temperature), ('humidity', r.humidity), ('calibration_hours', r.calibration_hours),
                       ('gas_ppm', r.gas_ppm), ('battery', r.battery)) b(name, v)
)
SELECT var_a, var_b,
       CASE WHEN var_a = var_b THEN CASE WHEN count(x) >= 2 AND var_pop(x) > 0 THEN 1.0 END
            ELSE regr_sxy(x, y) / nullif(sqrt(regr_sxx(x, y) * regr_syy(x, y)), 0) END AS r,
       count(*) FILTER (WHERE x IS NOT NULL AND y IS NOT NULL) AS n_pairs
FROM l GROUP BY var_a, var_b
