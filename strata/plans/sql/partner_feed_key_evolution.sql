-- Top-level JSON keys outside the partner contract: first file holding each, files and lines.
WITH obj AS (
  SELECT file_path, file_modified_at, line_no, line FROM landed_files
  WHERE CASE WHEN coalesce(json_valid(line), false) THEN json_type(line) = 'OBJECT' ELSE false END
), k AS (
  SELECT file_path, file_modified_at, line_no, unnest(list_distinct(json_keys(line))) AS key_name FROM obj
), extra AS (
  SELECT * FROM k
  WHERE key_name NOT IN ('order_ref', 'account_ref', 'amount', 'currency', 'status', 'event_time', 'lines')
), firsts AS (
  SELECT key_name, file_path, file_modified_at,
         row_number() OVER (PARTITION BY key_name ORDER BY file_modified_at, file_path) AS rn
  FROM extra
)
SELECT e.key_name, f.file_path AS first_file_path, f.file_modified_at AT TIME ZONE 'UTC' AS first_seen_at,
       count(DISTINCT e.file_path) AS files, count(*) AS lines
FROM extra e JOIN firsts f ON e.key_name = f.key_name AND f.rn = 1
GROUP BY e.key_name, f.file_path, f.file_modified_at
