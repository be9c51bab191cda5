-- Events behind the watermark of their file: the greatest event time of earlier files minus 2 hours.
WITH obj AS (
  SELECT file_path, file_modified_at, line_no, line FROM landed_files
  WHERE CASE WHEN coalesce(json_valid(line), false) THEN json_type(line) = 'OBJECT' ELSE false END
), bronze AS (
  SELECT file_path, file_modified_at, line_no,
         json_extract_string(line, '$.order_ref') AS order_ref, json_extract_string(line, '$.account_ref') AS account_ref,
         json_extract_string(line, '$.amount') AS amount, json_extract_string(line, '$.currency') AS currency,
         json_extract_string(line, '$.status') AS status, json_extract_string(line, '$.event_time') AS event_time,
         json_extract_string(line, '$.lines') AS lines
  FROM obj
), typed AS (
  SELECT file_path, file_modified_at, line_no, lines,
         CAST(order_ref AS BIGINT) AS order_id, trim(account_ref) AS account_id,
         TRY_CAST(amount AS DECIMAL(18,2)) AS amount, upper(trim(currency)) AS currency, lower(trim(status)) AS status,
         CASE WHEN regexp_matches(trim(event_time), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN TRY_CAST(trim(event_time) AS TIMESTAMPTZ) ELSE timezone('UTC', TRY_CAST(trim(event_time) AS TIMESTAMP)) END AS event_time,
         CAST(CASE WHEN coalesce(json_valid(lines), false) AND json_type(lines) = 'ARRAY' THEN json_array_length(lines) END AS INTEGER) AS line_count
  FROM bronze
), files AS (
  SELECT file_path, file_modified_at, max(event_time) AS fmax FROM typed GROUP BY file_path, file_modified_at
), marks AS (
  SELECT file_path,
         max(fmax) OVER (ORDER BY file_modified_at, file_path ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - INTERVAL 2 HOUR AS watermark_at
  FROM files
)
SELECT t.file_path, t.line_no, t.order_id, t.status, t.event_time AT TIME ZONE 'UTC' AS event_time,
       m.watermark_at AT TIME ZONE 'UTC' AS watermark_at,
       (epoch_us(m.watermark_at) - epoch_us(t.event_time)) / 1e6 AS lateness_seconds
FROM typed t JOIN marks m ON t.file_path = m.file_path
WHERE t.event_time IS NOT NULL AND t.event_time < m.watermark_at
