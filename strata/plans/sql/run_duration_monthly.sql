-- Runs, mean and maximum duration in seconds per source, entity and UTC month.
WITH d AS (SELECT DISTINCT * FROM ingestion_runs),
s AS (
  SELECT source, entity, CAST(date_trunc('month', started_at AT TIME ZONE 'UTC') AS DATE) AS month,
         (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 AS secs
  FROM d
)
SELECT source, entity, month, count(*) AS runs, avg(secs) AS mean_seconds, max(secs) AS max_seconds
FROM s GROUP BY source, entity, month
