-- Latest logged run per source and entity (greatest started_at, finished_at, run_id).
WITH d AS (SELECT DISTINCT * FROM ingestion_runs),
r AS (
  SELECT *, row_number() OVER (PARTITION BY source, entity
                               ORDER BY started_at DESC, finished_at DESC, run_id DESC,
                                        state DESC NULLS LAST, trigger_type DESC NULLS LAST,
                                        bronze_count DESC NULLS LAST, silver_count DESC NULLS LAST,
                                        detail DESC NULLS LAST) AS rn
  FROM d
)
SELECT source, entity, run_id, state, trigger_type, started_at AT TIME ZONE 'UTC' AS started_at,
       finished_at AT TIME ZONE 'UTC' AS finished_at, bronze_count, silver_count, detail
FROM r WHERE rn = 1
