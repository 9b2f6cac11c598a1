-- Null count of every loaded column.
SELECT column_name, null_count::BIGINT AS null_count, (SELECT count(*) FROM readings) AS total_rows FROM (
  SELECT 'reading_id' AS column_name, count(*) FILTER (WHERE reading_id IS NULL) AS null_count FROM readings
  UNION ALL SELECT 'batch_id', count(*) FILTER (WHERE batch_id IS NULL) FROM readings
  UNION ALL SELECT 'sensor_id', count(*) FILTER (WHERE sensor_id IS NULL) FROM readings
  UNION ALL SELECT 'ts', count(*) FILTER (WHERE ts IS NULL) FROM readings
  UNION ALL SELECT 'temperature', count(*) FILTER (WHERE temperature IS NULL) FROM readings
  UNION ALL SELECT 'humidity', count(*) FILTER (WHERE humidity IS NULL) FROM readings
  UNION ALL SELECT 'calibration_hours', count(*) FILTER (WHERE calibration_hours IS NULL) FROM readings
  UNION ALL SELECT 'calibration_days', count(*) FILTER (WHERE calibration_days IS NULL) FROM readings
  UNION ALL SELECT 'battery', count(*) FILTER (WHERE battery IS NULL) FROM readings
  UNION ALL SELECT 'gas_ppm', count(*) FILTER (WHERE gas_ppm IS NULL) FROM readings
  UNION ALL SELECT 'note', count(*) FILTER (WHERE note IS NULL) FROM readings
)
