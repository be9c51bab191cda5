-- Drift that appeared (new) or went away (resolved) between each object's two latest fetches,
-- for checked entities whose object is described by both.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY connection, object_name ORDER BY fetched_at DESC, doc_id DESC) AS r
  FROM describe_docs
), fields AS (
  SELECT r, connection, object_name, json_extract_string(body, '$.fields[' || i || '].name') AS column_name
  FROM ranked, range(CAST(CASE WHEN coalesce(json_valid(body), false) AND json_type(json_extract(body, '$.fields')) = 'ARRAY'
                              THEN json_array_length(json_extract(body, '$.fields')) ELSE 0 END AS BIGINT)) AS t(i)
  WHERE r <= 2
), live AS (SELECT DISTINCT r, connection, object_name, column_name FROM fields),
checked AS (
  SELECT dataflow_group, dataflow_id, entity, coalesce(source_details['connection'], 'crm_main') AS connection,
         source_details['source_object'] AS object_name, coalesce(select_columns, []) AS cols
  FROM dataflow_spec
  WHERE coalesce(is_active, false) AND source_details['source_object'] IS NOT NULL
    AND source_format IN ('lakeflow_connect', 'delta')
), described AS (
  SELECT c.* FROM checked c
  WHERE EXISTS (SELECT 1 FROM live l WHERE l.r = 1 AND l.connection = c.connection AND l.object_name = c.object_name)
    AND EXISTS (SELECT 1 FROM live l WHERE l.r = 2 AND l.connection = c.connection AND l.object_name = c.object_name)
), contract AS (
  SELECT *, CAST(generate_subscripts(cols, 1) - 1 AS INTEGER) AS position, unnest(cols) AS column_name FROM described
), events AS (
  SELECT r.r, c.dataflow_group, c.entity, 'missing' AS kind, c.column_name, c.position
  FROM contract c, (VALUES (1), (2)) AS r(r)
  WHERE NOT EXISTS (SELECT 1 FROM live l WHERE l.r = r.r AND l.connection = c.connection
                    AND l.object_name = c.object_name AND l.column_name = c.column_name)
  UNION ALL
  SELECT l.r, d.dataflow_group, d.entity, 'added', l.column_name, CAST(NULL AS INTEGER)
  FROM described d JOIN live l ON l.connection = d.connection AND l.object_name = d.object_name
  WHERE NOT list_contains(d.cols, l.column_name)
), now AS (SELECT * FROM events WHERE r = 1), before AS (SELECT * FROM events WHERE r = 2)
SELECT n.dataflow_group, n.entity, n.kind, n.column_name, n.position, 'new' AS change FROM now n
WHERE NOT EXISTS (SELECT 1 FROM before b WHERE b.dataflow_group = n.dataflow_group AND b.entity = n.entity
                  AND b.kind = n.kind AND b.column_name = n.column_name AND b.position IS NOT DISTINCT FROM n.position)
UNION ALL
SELECT b.dataflow_group, b.entity, b.kind, b.column_name, b.position, 'resolved' FROM before b
WHERE NOT EXISTS (SELECT 1 FROM now n WHERE b.dataflow_group = n.dataflow_group AND b.entity = n.entity
                  AND b.kind = n.kind AND b.column_name = n.column_name AND b.position IS NOT DISTINCT FROM n.position)
