-- Readings of each upload, one per id, and whether an earlier accepted upload held them.
WITH up AS (
  SELECT batch_id, uploaded_at, coalesce(file_name <> '' AND lower(file_name) LIKE '%.csv', false) AS accepted FROM upload_batches
), once AS (
  SELECT r.batch_id, r.reading_id, count(*) AS n, any_value(ts) AS ts,
         bool_or(temperature IS NULL OR humidity IS NULL OR calibration_hours IS NULL OR battery IS NULL OR gas_ppm IS NULL) AS incomplete,
         bool_or(coalesce(humidity NOT BETWEEN 0 AND 100, false) OR coalesce(battery NOT BETWEEN 0 AND 100, false)
                 OR coalesce(calibration_hours < 0, false) OR coalesce(gas_ppm NOT BETWEEN 0 AND 1000000, false)) AS impossible
  FROM readings r GROUP BY ALL
), flagged AS (
  SELECT o.*, EXISTS (SELECT 1 FROM once e JOIN up f USING (batch_id) WHERE e.reading_id = o.reading_id AND f.accepted
                      AND (f.uploaded_at, f.batch_id) < (u.uploaded_at, u.batch_id)) AS known
  FROM once o JOIN up u USING (batch_id)
)
SELECT u.batch_id, u.uploaded_at, u.accepted, coalesce(sum(n), 0)::BIGINT AS lines, count(reading_id) AS readings, count(*) FILTER (known) AS known,
       count(*) FILTER (reading_id IS NOT NULL AND ts IS NULL) AS undated, count(*) FILTER (incomplete) AS incomplete, count(*) FILTER (impossible) AS impossible,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM up u LEFT JOIN flagged USING (batch_id) GROUP BY ALL
