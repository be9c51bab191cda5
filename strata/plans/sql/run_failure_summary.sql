-- Runs, failed runs, failure rate and first/last failure per source and entity.
WITH d AS (SELECT DISTINCT * FROM ingestion_runs)
SELECT source, entity, count(DISTINCT run_id) AS runs,
       count(DISTINCT run_id) FILTER (WHERE state = 'failed') AS failed_runs,
       count(DISTINCT run_id) FILTER (WHERE state = 'failed') / count(DISTINCT run_id) AS failure_rate,
       min(started_at) FILTER (WHERE state = 'failed') AT TIME ZONE 'UTC' AS first_failure_at,
       max(started_at) FILTER (WHERE state = 'failed') AT TIME ZONE 'UTC' AS last_failure_at
FROM d GROUP BY source, entity
