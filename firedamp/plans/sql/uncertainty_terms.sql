-- Uncertainty terms, total and confidence of every reading-uncertainty request.
WITH u AS (
  SELECT request_id, received_at,
         least(5, 0.5 + 0.1 * (calibration_hours / 24.0)) AS calibration_u,
         0.05 * abs(temperature - 22.5) + 0.02 * greatest(0, abs(humidity - 60) - 15) AS environment_u,
         CASE WHEN battery >= 50 THEN 0.2 WHEN battery >= 30 THEN 0.5 + 0.05 * (50 - battery) ELSE 1.5 + 0.1 * (30 - battery) END AS hardware_u
  FROM validated WHERE valid AND endpoint = 'reading_uncertainty'
), t AS (SELECT *, sqrt(calibration_u ^ 2 + environment_u ^ 2 + hardware_u ^ 2) AS total_u FROM u)
SELECT request_id, received_at, calibration_u, environment_u, hardware_u, total_u, greatest(0, 100 - 10 * total_u) AS confidence FROM t
