-- Column rules per spec with compare defaults: enabled unless false or an explicit null;
-- normalize only when the template names the lower-case word value; tolerance when present.
WITH r AS (
  SELECT dataflow_id, CAST(column_transforms AS JSON) AS j
  FROM dataflow_spec
  WHERE column_transforms IS NOT NULL AND trim(column_transforms) <> ''
), e AS (
  SELECT dataflow_id, CAST(i AS INTEGER) AS position, json_extract(j, '$[' || i || ']') AS rule
  FROM r, range(CAST(json_array_length(j) AS BIGINT)) AS t(i)
), c AS (
  SELECT *, json_extract(rule, '$.compare') AS cmp FROM e
)
SELECT dataflow_id, position,
       json_extract_string(rule, '$.name') AS name,
       json_extract_string(rule, '$.target') AS target,
       json_extract_string(rule, '$.type') AS type,
       CASE WHEN nullif(trim(json_extract_string(rule, '$.transform')), '') IS NULL THEN NULL
            ELSE json_extract_string(rule, '$.transform') END AS transform,
       CASE WHEN cmp IS NULL OR json_type(cmp) = 'NULL' THEN true
            WHEN json_extract(cmp, '$.enabled') IS NULL THEN true
            WHEN json_type(json_extract(cmp, '$.enabled')) = 'NULL' THEN false
            ELSE lower(json_extract_string(cmp, '$.enabled')) = 'true' END AS compare_enabled,
       CASE WHEN regexp_matches(json_extract_string(cmp, '$.normalize'), '\bvalue\b')
            THEN json_extract_string(cmp, '$.normalize') END AS normalize,
       TRY_CAST(json_extract_string(cmp, '$.tolerance') AS DOUBLE) AS tolerance
FROM c
