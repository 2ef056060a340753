-- Landed rows of the 2025-08 partition against the volume threshold.
WITH rows AS (
  SELECT file_path, line_no, CAST(line AS JSON) AS j
  FROM bronze_lines
  WHERE starts_with(file_path, 'yellow/2025-08/') AND NOT regexp_full_match(line, '\s*')
)
SELECT count(*) AS rows, CASE WHEN count(*) >= 3500000 THEN 'pass' ELSE 'fail' END AS status
FROM rows
