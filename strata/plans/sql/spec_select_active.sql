-- Every spec row with its active flag: only an explicit true is active.
SELECT dataflow_group, dataflow_id, entity, coalesce(is_active, false) AS active
FROM dataflow_spec
