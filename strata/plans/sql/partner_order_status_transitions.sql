-- Consecutive status pairs per order in event-time order over distinct events passing the drop rules.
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
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY order_ref, account_ref, amount, currency, status, event_time, lines
                               ORDER BY file_modified_at, file_path, line_no) AS rn
  FROM bronze
), firsts AS (
  SELECT file_path, file_modified_at, line_no, lines,
         CAST(order_ref AS BIGINT) AS order_id, trim(account_ref) AS account_id,
         TRY_CAST(amount AS DECIMAL(18,2)) AS amount, upper(trim(currency)) AS currency, lower(trim(status)) AS status,
         CASE WHEN regexp_matches(trim(event_time), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN TRY_CAST(trim(event_time) AS TIMESTAMPTZ) ELSE timezone('UTC', TRY_CAST(trim(event_time) AS TIMESTAMP)) END AS event_time
  FROM ranked WHERE rn = 1
), steps AS (
  SELECT order_id, status AS from_status,
         lead(status) OVER (PARTITION BY order_id ORDER BY event_time, file_modified_at, file_path, line_no) AS to_status,
         lead(1) OVER (PARTITION BY order_id ORDER BY event_time, file_modified_at, file_path, line_no) AS has_next
  FROM firsts
  WHERE order_id IS NOT NULL AND coalesce(status IN ('created', 'paid', 'shipped', 'cancelled', 'refunded'), false)
    AND event_time IS NOT NULL
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT order_id) AS orders
FROM steps WHERE has_next IS NOT NULL GROUP BY from_status, to_status
