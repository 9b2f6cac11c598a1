-- Each predictor's correlation with gas, graded.
WITH l AS (
  SELECT p.name AS feature, p.v AS x, r.gas_ppm AS y
  FROM readings r, LATERAL (VALUES ('temperature', r.temperature), ('humidity', r.humidity),
                                   ('calibration_hours', r.calibration_hours), ('battery', r.battery)) p(name, v)
), c AS (
  SELECT feature, regr_sxy(x, y) / nullif(sqrt(regr_sxx(x, y) * regr_syy(x, y)), 0) AS r FROM l GROUP BY feature
)
SELECT feature, r, round(r, 3) AS r_3dp,
       CASE WHEN abs(r) < 0.1 THEN 'negligible' WHEN abs(r) < 0.3 THEN 'weak' WHEN abs(r) < 0.5 THEN 'moderate'
            WHEN abs(r) < 0.7 THEN 'strong' WHEN r IS NOT NULL THEN 'very_strong' END AS strength,
       CASE WHEN r IS NULL OR abs(r) < 0.1 THEN NULL WHEN r > 0 THEN 'positive' ELSE 'negative' END AS direction
FROM c
