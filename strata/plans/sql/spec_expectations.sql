-- Quality rules per spec: warn from expect when non-empty else expect_or_warn; drop; fail.
WITH q AS (
  SELECT dataflow_id, CAST(data_quality_expectations AS JSON) AS j
  FROM dataflow_spec
  WHERE data_quality_expectations IS NOT NULL AND trim(data_quality_expectations) <> ''
), sources AS (
  SELECT dataflow_id, 'warn' AS action,
         CASE WHEN coalesce(len(json_keys(j, '$.expect')), 0) > 0 THEN '$.expect' ELSE '$.expect_or_warn' END AS path, j
  FROM q
  UNION ALL SELECT dataflow_id, 'drop', '$.expect_or_drop', j FROM q
  UNION ALL SELECT dataflow_id, 'fail', '$.expect_or_fail', j FROM q
), named AS (
  SELECT dataflow_id, action, path, j, unnest(coalesce(json_keys(j, path), [])) AS rule_name FROM sources
)
SELECT dataflow_id, action, rule_name,
       json_extract_string(json_extract(j, path), '$."' || rule_name || '"') AS predicate
FROM named
