-- One row per item of each order event's lines array.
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
)
SELECT file_path, line_no, order_id, status, CAST(i AS INTEGER) AS item_no,
       json_extract_string(lines, '$[' || i || '].sku') AS sku,
       TRY_CAST(json_extract_string(lines, '$[' || i || '].qty') AS INTEGER) AS qty,
       TRY_CAST(json_extract_string(lines, '$[' || i || '].unit_price') AS DOUBLE) AS unit_price
FROM typed, range(CAST(coalesce(line_count, 0) AS BIGINT)) AS r(i)
