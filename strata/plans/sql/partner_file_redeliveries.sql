-- Landed files repeating an earlier-arrived file line for line, with the original and the delay.
WITH per_file AS (
  SELECT file_path, max(file_modified_at) AS file_modified_at, count(*) AS lines,
         list(struct_pack(n := line_no, l := line) ORDER BY line_no, line) AS content
  FROM landed_files GROUP BY file_path
), ranked AS (
  SELECT *, first_value(file_path) OVER w AS original_file_path,
         first_value(file_modified_at) OVER w AS original_modified_at
  FROM per_file
  WINDOW w AS (PARTITION BY content ORDER BY file_modified_at, file_path
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT file_path, file_modified_at AT TIME ZONE 'UTC' AS file_modified_at, original_file_path,
       original_modified_at AT TIME ZONE 'UTC' AS original_modified_at, lines,
       (epoch_us(file_modified_at) - epoch_us(original_modified_at)) / 1e6 AS redelivered_after_seconds
FROM ranked WHERE file_path <> original_file_path
