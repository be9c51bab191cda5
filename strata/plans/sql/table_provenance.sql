-- Properties stamped on each table the ingest job writes: the spec's own properties, with the
-- five provenance keys overriding them; bronze only when the job lands it.
WITH act AS (
  SELECT * FROM dataflow_spec WHERE coalesce(is_active, false)
), tables AS (
  SELECT target_details['silver_table'] AS table_name, * FROM act
  UNION ALL
  SELECT target_details['bronze_table'], * FROM act
  WHERE (source_format = 'delta' AND trim(coalesce(source_details['raw_table'], '')) <> '')
     OR (source_format = 'cloudfiles' AND trim(coalesce(source_details['path'], '')) <> '')
), prov AS (
  SELECT table_name, 'generated_by' AS prop_key, 'strata' AS prop_value FROM tables
  UNION ALL SELECT table_name, 'pf.dataflow_id', dataflow_id FROM tables
  UNION ALL SELECT table_name, 'pf.spec_version', CAST(spec_version AS VARCHAR) FROM tables
  UNION ALL SELECT table_name, 'pf.framework_version', '1.3.0' FROM tables
  UNION ALL SELECT table_name, 'pf.env', 'dev' FROM tables
), own AS (
  SELECT table_name, unnest(map_keys(table_properties)) AS prop_key, unnest(map_values(table_properties)) AS prop_value
  FROM tables WHERE table_properties IS NOT NULL
)
SELECT * FROM prov
UNION ALL
SELECT * FROM own
WHERE prop_key NOT IN ('generated_by', 'pf.dataflow_id', 'pf.spec_version', 'pf.framework_version', 'pf.env')
