-- Share of rows whose distance, fare and total are non-negative JSON numbers.
WITH rows AS (
  SELECT file_path, line_no, CAST(line AS JSON) AS j
  FROM bronze_lines
  WHERE starts_with(file_path, 'yellow/2025-08/') AND NOT regexp_full_match(line, '\s*')
)
SELECT
  count(*) FILTER (WHERE (json_type(j, '$.trip_distance') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND NOT isnan(CAST(json_extract(j, '$.trip_distance') AS DOUBLE)) AND CAST(json_extract(j, '$.trip_distance') AS DOUBLE) >= 0) AND (json_type(j, '$.fare_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND NOT isnan(CAST(json_extract(j, '$.fare_amount') AS DOUBLE)) AND CAST(json_extract(j, '$.fare_amount') AS DOUBLE) >= 0) AND (json_type(j, '$.total_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND NOT isnan(CAST(json_extract(j, '$.total_amount') AS DOUBLE)) AND CAST(json_extract(j, '$.total_amount') AS DOUBLE) >= 0)) AS valid_rows,
  count(*) AS rows,
  coalesce(CASE WHEN count(*) > 0 THEN CAST(printf('%.2f', (CAST(count(*) FILTER (WHERE (json_type(j, '$.trip_distance') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND NOT isnan(CAST(json_extract(j, '$.trip_distance') AS DOUBLE)) AND CAST(json_extract(j, '$.trip_distance') AS DOUBLE) >= 0) AND (json_type(j, '$.fare_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND NOT isnan(CAST(json_extract(j, '$.fare_amount') AS DOUBLE)) AND CAST(json_extract(j, '$.fare_amount') AS DOUBLE) >= 0) AND (json_type(j, '$.total_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND NOT isnan(CAST(json_extract(j, '$.total_amount') AS DOUBLE)) AND CAST(json_extract(j, '$.total_amount') AS DOUBLE) >= 0)) AS DOUBLE) / count(*)) * 100) AS DOUBLE) END, 0.0) AS percent,
  CASE WHEN coalesce(CASE WHEN count(*) > 0 THEN CAST(printf('%.2f', (CAST(count(*) FILTER (WHERE (json_type(j, '$.trip_distance') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND NOT isnan(CAST(json_extract(j, '$.trip_distance') AS DOUBLE)) AND CAST(json_extract(j, '$.trip_distance') AS DOUBLE) >= 0) AND (json_type(j, '$.fare_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND NOT isnan(CAST(json_extract(j, '$.fare_amount') AS DOUBLE)) AND CAST(json_extract(j, '$.fare_amount') AS DOUBLE) >= 0) AND (json_type(j, '$.total_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND NOT isnan(CAST(json_extract(j, '$.total_amount') AS DOUBLE)) AND CAST(json_extract(j, '$.total_amount') AS DOUBLE) >= 0)) AS DOUBLE) / count(*)) * 100) AS DOUBLE) END, 0.0) >= 90 THEN 'pass' ELSE 'fail' END AS status
FROM rows
