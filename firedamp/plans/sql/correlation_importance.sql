-- Importance share of each predictor from |r| with gas.
WITH l AS (
  SELECT p.name AS feature, p.v AS x, r.gas_ppm AS y
  FROM readings r, LATERAL (VALUES ('temperature', r.temperature), ('humidity', r.humidity),
                                   ('calibration_hours', r.calibration_hours), ('battery', r.battery)) p(name, v)
), c AS (
  SELECT feature, coalesce(abs(regr_sxy(x, y) / nullif(sqrt(regr_sxx(x, y) * regr_syy(x, y)), 0)), 0) AS a
  FROM l GROUP BY feature
)
SELECT feature, CASE WHEN sum(a) OVER () > 0 THEN a / sum(a) OVER () ELSE 0.25 END AS importance FROM c
