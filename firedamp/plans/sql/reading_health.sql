-- Drift, uncertainty and reliability grades of every complete reading.
WITH e AS (SELECT min(temperature) AS tmin, max(temperature) AS tmax, max(calibration_hours) AS cmax FROM readings),
r AS (
  SELECT reading_id, batch_id, sensor_id, ts, temperature, humidity, calibration_hours, battery, calibration_hours / 24.0 AS d, tmin, tmax, cmax
  FROM readings CROSS JOIN e
  WHERE temperature IS NOT NULL AND humidity IS NOT NULL AND calibration_hours IS NOT NULL AND battery IS NOT NULL
), x AS (
  SELECT *,
    0.1 * d + 0.05 * greatest(0, d - 7) + 0.02 * abs(temperature - 22.5)
      + CASE WHEN humidity < 45 THEN 0.01 * (45 - humidity) WHEN humidity > 75 THEN 0.015 * (humidity - 75) ELSE 0 END
      + CASE WHEN battery >= 50 THEN 0 WHEN battery >= 30 THEN 0.02 * (50 - battery) ELSE 0.4 + 0.05 * (30 - battery) END AS total_drift,
    sqrt(least(5, 0.5 + 0.1 * d) ^ 2 + (0.05 * abs(temperature - 22.5) + 0.02 * greatest(0, abs(humidity - 60) - 15)) ^ 2
         + (CASE WHEN battery >= 50 THEN 0.2 WHEN battery >= 30 THEN 0.5 + 0.05 * (50 - battery) ELSE 1.5 + 0.1 * (30 - battery) END) ^ 2) AS total_u,
    greatest(0, 100 - CASE WHEN (tmin IS NOT NULL AND temperature < tmin) OR (tmax IS NOT NULL AND temperature > tmax) THEN 30 ELSE 0 END
                    - CASE WHEN battery < 20 THEN 40 WHEN battery < 50 THEN 15 ELSE 0 END
                    - CASE WHEN cmax IS NOT NULL AND calibration_hours > cmax THEN 20 WHEN cmax IS NOT NULL AND calibration_hours > 0.8 * cmax THEN 10 ELSE 0 END) AS score
  FROM r
), y AS (SELECT *, greatest(0, 100 - 10 * total_u) AS confidence FROM x)
SELECT reading_id, batch_id, sensor_id, ts, d AS calibration_days, total_drift,
       CASE WHEN abs(total_drift) < 0.5 THEN 'low' WHEN abs(total_drift) < 1 THEN 'moderate' WHEN abs(total_drift) < 2 THEN 'high' ELSE 'critical' END AS severity,
       CASE WHEN abs(total_drift) > 2 THEN 'immediate' WHEN abs(total_drift) > 1 OR d > 14 THEN 'within_48h'
            WHEN abs(total_drift) > 0.5 OR d > 7 THEN 'within_week' ELSE 'routine' END AS advice,
       total_u, confidence,
       CASE WHEN confidence >= 90 THEN 'very_high' WHEN confidence >= 75 THEN 'high' WHEN confidence >= 60 THEN 'medium'
            WHEN confidence >= 40 THEN 'low' ELSE 'very_low' END AS confidence_class,
       score::INTEGER AS reliability_score, CASE WHEN score >= 80 THEN 'high' WHEN score >= 50 THEN 'medium' ELSE 'low' END AS reliability_level
FROM y
