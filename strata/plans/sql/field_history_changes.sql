-- Field changes between successive describe documents (with a fields list) of each object.
WITH docs AS (
  SELECT doc_id, connection, object_name, fetched_at, body,
         lag(doc_id) OVER (PARTITION BY connection, object_name ORDER BY fetched_at, doc_id) AS prev_doc
  FROM describe_docs
  WHERE coalesce(json_valid(body), false) AND json_type(json_extract(body, '$.fields')) = 'ARRAY'
), fields AS (
  SELECT d.doc_id, json_extract_string(body, '$.fields[' || i || '].name') AS name,
         json_extract_string(body, '$.fields[' || i || '].type') AS type,
         coalesce(TRY_CAST(json_extract_string(body, '$.fields[' || i || '].nillable') AS BOOLEAN), true) AS nullable
  FROM docs d, range(CAST(json_array_length(json_extract(body, '$.fields')) AS BIGINT)) AS r(i)
), pairs AS (
  SELECT d.doc_id, d.connection, d.object_name, d.fetched_at, d.prev_doc FROM docs d WHERE prev_doc IS NOT NULL
), cur AS (
  SELECT p.doc_id AS pair_doc, f.name, f.type, f.nullable FROM pairs p JOIN fields f ON f.doc_id = p.doc_id
), prev AS (
  SELECT p.doc_id AS pair_doc, f.name, f.type, f.nullable FROM pairs p JOIN fields f ON f.doc_id = p.prev_doc
), cmp AS (
  SELECT p.connection, p.object_name, p.doc_id, p.fetched_at, coalesce(c.name, o.name) AS field_name,
         o.type AS old_type, c.type AS new_type, o.nullable AS old_nullable, c.nullable AS new_nullable,
         c.name IS NULL AS removed, o.name IS NULL AS added
  FROM cur c FULL OUTER JOIN prev o ON c.pair_doc = o.pair_doc AND c.name = o.name
  JOIN pairs p ON p.doc_id = coalesce(c.pair_doc, o.pair_doc)
)
SELECT connection, object_name, doc_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, field_name,
       'added' AS change, CAST(NULL AS VARCHAR) AS old_value, CAST(NULL AS VARCHAR) AS new_value FROM cmp WHERE added
UNION ALL
SELECT connection, object_name, doc_id, fetched_at AT TIME ZONE 'UTC', field_name, 'removed', NULL, NULL FROM cmp WHERE removed
UNION ALL
SELECT connection, object_name, doc_id, fetched_at AT TIME ZONE 'UTC', field_name, 'type_changed', old_type, new_type
FROM cmp WHERE NOT added AND NOT removed AND old_type IS DISTINCT FROM new_type
UNION ALL
SELECT connection, object_name, doc_id, fetched_at AT TIME ZONE 'UTC', field_name, 'nullable_changed',
       CAST(old_nullable AS VARCHAR), CAST(new_nullable AS VARCHAR)
FROM cmp WHERE NOT added AND NOT removed AND old_nullable <> new_nullable
