-- Share of rows whose pickup text lies in 2025-08.
WITH rows AS (
  SELECT file_path, line_no, CAST(line AS JSON) AS j
  FROM bronze_lines
  WHERE starts_with(file_path, 'yellow/2025-08/') AND NOT regexp_full_match(line, '\s*')
)
SELECT
  count(*) FILTER (WHERE (json_type(j, '$.tpep_pickup_datetime') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.tpep_pickup_datetime'), '\d{4}-\d{2}-\d{2}(?:[T ](?:[01]\d|2[0-3])(?::[0-5]\d(?::[0-5]\d(?:[.,]\d{1,6})?)?)?(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d(?::?[0-5]\d(?:\.\d{1,6})?)?)?)?)?') AND try_strptime(substr(json_extract_string(j, '$.tpep_pickup_datetime'), 1, 10), '%Y-%m-%d') IS NOT NULL AND substr(json_extract_string(j, '$.tpep_pickup_datetime'), 1, 7) = '2025-08')) AS valid_rows,
  count(*) AS rows,
  coalesce(CASE WHEN count(*) > 0 THEN CAST(printf('%.2f', (CAST(count(*) FILTER (WHERE (json_type(j, '$.tpep_pickup_datetime') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.tpep_pickup_datetime'), '\d{4}-\d{2}-\d{2}(?:[T ](?:[01]\d|2[0-3])(?::[0-5]\d(?::[0-5]\d(?:[.,]\d{1,6})?)?)?(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d(?::?[0-5]\d(?:\.\d{1,6})?)?)?)?)?') AND try_strptime(substr(json_extract_string(j, '$.tpep_pickup_datetime'), 1, 10), '%Y-%m-%d') IS NOT NULL AND substr(json_extract_string(j, '$.tpep_pickup_datetime'), 1, 7) = '2025-08')) AS DOUBLE) / count(*)) * 100) AS DOUBLE) END, 0.0) AS percent,
  CASE WHEN coalesce(CASE WHEN count(*) > 0 THEN CAST(printf('%.2f', (CAST(count(*) FILTER (WHERE (json_type(j, '$.tpep_pickup_datetime') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.tpep_pickup_datetime'), '\d{4}-\d{2}-\d{2}(?:[T ](?:[01]\d|2[0-3])(?::[0-5]\d(?::[0-5]\d(?:[.,]\d{1,6})?)?)?(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d(?::?[0-5]\d(?:\.\d{1,6})?)?)?)?)?') AND try_strptime(substr(json_extract_string(j, '$.tpep_pickup_datetime'), 1, 10), '%Y-%m-%d') IS NOT NULL AND substr(json_extract_string(j, '$.tpep_pickup_datetime'), 1, 7) = '2025-08')) AS DOUBLE) / count(*)) * 100) AS DOUBLE) END, 0.0) >= 99 THEN 'pass' ELSE 'fail' END AS status
FROM rows
