-- Raw readings lines renamed and typed: NaN to null, trimmed date and time parsed strictly.
SELECT reading_id, batch_id, sensor_id,
       try_strptime(trim(fecha) || ' ' || trim(hora), '%Y-%m-%d %H:%M:%S') AS ts,
       CASE WHEN isnan(temperatura_sensor) THEN NULL ELSE temperatura_sensor END AS temperature,
       CASE WHEN isnan(humedad_ambiente) THEN NULL ELSE humedad_ambiente END AS humidity,
       CASE WHEN isnan(tiempo_desde_calibracion) THEN NULL ELSE tiempo_desde_calibracion END AS calibration_hours,
       CASE WHEN isnan(tiempo_desde_calibracion) THEN NULL ELSE tiempo_desde_calibracion END / 24.0 AS calibration_days,
       CASE WHEN isnan(nivel_bateria) THEN NULL ELSE nivel_bateria END AS battery,
       CASE WHEN isnan(nivel_gas_metano) THEN NULL ELSE nivel_gas_metano END AS gas_ppm,
       observacion AS note
FROM gas_readings
