-- Business-key pairs of every spec, 0-based in listed order.
WITH k AS (
  SELECT dataflow_id, CAST(primary_keys AS JSON) AS j
  FROM dataflow_spec
  WHERE primary_keys IS NOT NULL AND trim(primary_keys) <> ''
)
SELECT dataflow_id, CAST(i AS INTEGER) AS position,
       json_extract_string(j, '$[' || i || '].source') AS source,
       json_extract_string(j, '$[' || i || '].target') AS target
FROM k, range(CAST(json_array_length(j) AS BIGINT)) AS r(i)
