-- Hours since each active entity's last succeeded run, as of the latest finish in the log.
WITH as_of AS (SELECT max(finished_at) AS t FROM ingestion_runs),
ok AS (
  SELECT source, entity, max(finished_at) AS last_success_at
  FROM ingestion_runs, as_of WHERE state = 'succeeded' AND finished_at <= as_of.t GROUP BY source, entity
)
SELECT s.dataflow_group, s.entity, ok.last_success_at AT TIME ZONE 'UTC' AS last_success_at,
       (epoch_us(as_of.t) - epoch_us(ok.last_success_at)) / 3.6e9 AS hours_since
FROM dataflow_spec s CROSS JOIN as_of
LEFT JOIN ok ON ok.source = s.dataflow_group AND ok.entity = s.entity
WHERE coalesce(s.is_active, false)
