-- Every upload validated, with lines landed and the current training input marked.
WITH u AS (
  SELECT batch_id, file_name, uploaded_at,
         CASE WHEN file_name IS NULL THEN 'no_file' WHEN file_name = '' THEN 'empty_name'
              WHEN NOT lower(file_name) LIKE '%.csv' THEN 'not_csv' END AS reason
  FROM upload_batches
), l AS (SELECT batch_id, count(*) AS lines FROM gas_readings GROUP BY batch_id),
c AS (SELECT batch_id FROM u WHERE reason IS NULL ORDER BY uploaded_at DESC, batch_id DESC LIMIT 1)
SELECT u.batch_id, file_name, uploaded_at, reason IS NULL AS accepted, reason,
       CASE WHEN reason IS NULL THEN coalesce(l.lines, 0) ELSE 0 END::BIGINT AS rows_landed,
       u.batch_id IN (SELECT batch_id FROM c) AS is_current
FROM u LEFT JOIN l ON l.batch_id = u.batch_id
