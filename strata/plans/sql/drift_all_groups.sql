-- Missing and added columns of every active described entity, against its latest document.
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY connection, object_name ORDER BY fetched_at DESC, doc_id DESC) AS rn
    FROM describe_docs
  ) WHERE rn = 1
), fields AS (
  SELECT connection, object_name, CAST(i AS INTEGER) AS position, json_extract(body, '$.fields[' || i || ']') AS f
  FROM latest, range(CAST(CASE WHEN json_type(json_extract(body, '$.fields')) = 'ARRAY'
                              THEN json_array_length(json_extract(body, '$.fields')) ELSE 0 END AS BIGINT)) AS r(i)
  WHERE coalesce(json_valid(body), false)
), live AS (
  SELECT DISTINCT connection, object_name, json_extract_string(f, '$.name') AS column_name FROM fields
), checked AS (
  SELECT dataflow_group, dataflow_id, entity, coalesce(source_details['connection'], 'crm_main') AS connection,
         source_details['source_object'] AS object_name, coalesce(select_columns, []) AS cols
  FROM dataflow_spec
  WHERE coalesce(is_active, false) AND source_details['source_object'] IS NOT NULL
    AND source_format IN ('lakeflow_connect', 'delta')
), described AS (
  SELECT c.* FROM checked c WHERE EXISTS (
    SELECT 1 FROM live l WHERE l.connection = c.connection AND l.object_name = c.object_name)
), contract AS (
  SELECT dataflow_group, dataflow_id, entity, connection, object_name,
         CAST(generate_subscripts(cols, 1) - 1 AS INTEGER) AS position, unnest(cols) AS column_name
  FROM described
)
SELECT dataflow_group, entity, 'missing' AS kind, column_name, position FROM contract c
WHERE NOT EXISTS (SELECT 1 FROM live l WHERE l.connection = c.connection AND l.object_name = c.object_name
                                         AND l.column_name = c.column_name)
UNION ALL
SELECT d.dataflow_group, d.entity, 'added', l.column_name, CAST(NULL AS INTEGER)
FROM described d JOIN live l ON l.connection = d.connection AND l.object_name = d.object_name
WHERE NOT list_contains(d.cols, l.column_name)
