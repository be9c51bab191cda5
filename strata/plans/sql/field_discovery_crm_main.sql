-- Fields of the latest describe document of every (connection, object); error documents give none.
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
)
SELECT connection, object_name, position, json_extract_string(f, '$.name') AS name,
       json_extract_string(f, '$.type') AS type,
       coalesce(TRY_CAST(json_extract_string(f, '$.nillable') AS BOOLEAN), true) AS nullable,
       TRY_CAST(json_extract_string(f, '$.length') AS INTEGER) AS length,
       coalesce(list_transform(
         list_filter(CAST(json_extract(f, '$.picklistValues') AS JSON[]),
                     lambda p: coalesce(TRY_CAST(json_extract_string(p, '$.active') AS BOOLEAN), false)),
         lambda p: json_extract_string(p, '$.value')), []) AS picklist_values,
       coalesce(json_type(json_extract(f, '$.calculated')) = 'BOOLEAN'
                AND CAST(json_extract_string(f, '$.calculated') AS BOOLEAN), false) AS calculated,
       coalesce(json_extract_string(f, '$.type') IN ('address', 'location', 'base64', 'complexvalue'), false) AS compound
FROM fields
