-- Last succeeded counts per entity and UTC day, and the bronze change from the previous logged day.
WITH ok AS (
  SELECT *, CAST(started_at AT TIME ZONE 'UTC' AS DATE) AS day FROM ingestion_runs
  WHERE state = 'succeeded' AND bronze_count IS NOT NULL
), last AS (
  SELECT *, row_number() OVER (PARTITION BY source, entity, day
                               ORDER BY started_at DESC, finished_at DESC, run_id DESC,
                                        bronze_count DESC, silver_count DESC NULLS LAST) AS rn
  FROM ok
)
SELECT source, entity, day, bronze_count, silver_count,
       bronze_count - lag(bronze_count) OVER (PARTITION BY source, entity ORDER BY day) AS bronze_delta
FROM last WHERE rn = 1
