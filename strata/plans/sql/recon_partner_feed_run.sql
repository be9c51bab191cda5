-- Partner order silver against the landed bronze: order_ref read as an integer joins order_id;
-- six compared columns (amount within 0.005, NULL as 0); repeated orders fan out.
WITH obj AS (
  SELECT line FROM landed_files
  WHERE CASE WHEN coalesce(json_valid(line), false) THEN json_type(line) = 'OBJECT' ELSE false END
), bronze AS (
  SELECT json_extract_string(line, '$.order_ref') AS order_ref, json_extract_string(line, '$.account_ref') AS account_ref,
         json_extract_string(line, '$.amount') AS amount, json_extract_string(line, '$.currency') AS currency,
         json_extract_string(line, '$.status') AS status, json_extract_string(line, '$.event_time') AS event_time,
         json_extract_string(line, '$.lines') AS lines
  FROM obj
), typed AS (
  SELECT TRY_CAST(order_ref AS BIGINT) AS k, CAST(order_ref AS BIGINT) AS order_id, trim(account_ref) AS account_id,
         TRY_CAST(amount AS DECIMAL(18,2)) AS amount, upper(trim(currency)) AS currency, lower(trim(status)) AS status,
         CASE WHEN regexp_matches(trim(event_time), '(Z|[+-][0-9]{2}(:?[0-9]{2})?)$') THEN TRY_CAST(trim(event_time) AS TIMESTAMPTZ) ELSE timezone('UTC', TRY_CAST(trim(event_time) AS TIMESTAMP)) END AS event_time,
         CAST(CASE WHEN coalesce(json_valid(lines), false) AND json_type(lines) = 'ARRAY'
                   THEN json_array_length(lines) END AS INTEGER) AS line_count
  FROM bronze
), silver AS (
  SELECT * FROM typed
  WHERE order_id IS NOT NULL AND coalesce(status IN ('created', 'paid', 'shipped', 'cancelled', 'refunded'), false)
), pairs AS (
  SELECT s.account_id IS DISTINCT FROM t.account_id AS d1,
         s.currency IS DISTINCT FROM t.currency AS d2,
         s.status IS DISTINCT FROM t.status AS d3,
         s.event_time IS DISTINCT FROM t.event_time AS d4,
         s.line_count IS DISTINCT FROM t.line_count AS d5,
         abs(coalesce(CAST(s.amount AS DOUBLE), 0) - coalesce(CAST(t.amount AS DOUBLE), 0)) > 0.005 AS d6
  FROM typed s JOIN silver t ON s.k = t.order_id
), agg AS (
  SELECT count(*) AS pairs, count(*) FILTER (WHERE d1 OR d2 OR d3 OR d4 OR d5 OR d6) AS rows_with_diff,
         count(*) FILTER (WHERE d1) + count(*) FILTER (WHERE d2) + count(*) FILTER (WHERE d3)
         + count(*) FILTER (WHERE d4) + count(*) FILTER (WHERE d5) + count(*) FILTER (WHERE d6) AS cells
  FROM pairs
)
SELECT 'partner_orders' AS entity, (SELECT count(*) FROM bronze) AS source_count, (SELECT count(*) FROM silver) AS target_count,
       CASE WHEN (SELECT count(*) FROM bronze) = 0 THEN 0.0 ELSE pairs / (SELECT count(*) FROM bronze) END AS key_match_rate,
       CASE WHEN pairs = 0 THEN 0.0 ELSE 1 - rows_with_diff / pairs END AS row_match_rate,
       CASE WHEN pairs = 0 THEN 0.0 ELSE 1 - cells / (pairs * 6) END AS attr_match_rate
FROM agg
