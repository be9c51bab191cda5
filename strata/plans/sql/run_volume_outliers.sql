-- Succeeded runs whose bronze count leaves the band of the previous 10 runs of the entity.
WITH d AS (
  SELECT DISTINCT * FROM ingestion_runs WHERE state = 'succeeded' AND bronze_count IS NOT NULL
), w AS (
  SELECT source, entity, run_id, started_at, bronze_count,
         count(*) OVER prev AS n,
         avg(CAST(bronze_count AS DOUBLE)) OVER prev AS trailing_mean,
         stddev_pop(CAST(bronze_count AS DOUBLE)) OVER prev AS trailing_stddev
  FROM d
  WINDOW prev AS (PARTITION BY source, entity ORDER BY started_at, run_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)
)
SELECT source, entity, run_id, started_at AT TIME ZONE 'UTC' AS started_at, bronze_count, trailing_mean, trailing_stddev
FROM w
WHERE n >= 10 AND ((trailing_stddev = 0 AND bronze_count <> trailing_mean)
                   OR abs(bronze_count - trailing_mean) > 3 * trailing_stddev)
