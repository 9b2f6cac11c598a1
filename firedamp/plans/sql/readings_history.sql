-- The line of each reading from the latest accepted upload.
SELECT r.reading_id, r.batch_id, r.sensor_id, r.ts, r.temperature, r.humidity, r.calibration_hours, r.calibration_days,
       r.battery, r.gas_ppm, r.note
FROM readings r JOIN upload_batches u USING (batch_id)
WHERE u.file_name <> '' AND lower(u.file_name) LIKE '%.csv'
QUALIFY row_number() OVER (PARTITION BY r.reading_id ORDER BY u.uploaded_at DESC, r.batch_id DESC) = 1
