-- Share of rows whose zone ids are JSON integers from 1 to 265.
WITH rows AS (
  SELECT file_path, line_no, CAST(line AS JSON) AS j
  FROM bronze_lines
  WHERE starts_with(file_path, 'yellow/2025-08/') AND NOT regexp_full_match(line, '\s*')
)
SELECT
  count(*) FILTER (WHERE (json_type(j, '$.PULocationID') IN ('UBIGINT', 'BIGINT') AND CAST(json_extract(j, '$.PULocationID') AS BIGINT) BETWEEN 1 AND 265) AND (json_type(j, '$.DOLocationID') IN ('UBIGINT', 'BIGINT') AND CAST(json_extract(j, '$.DOLocationID') AS BIGINT) BETWEEN 1 AND 265)) AS valid_rows,
  count(*) AS rows,
  coalesce(CASE WHEN count(*) > 0 THEN CAST(printf('%.2f', (CAST(count(*) FILTER (WHERE (json_type(j, '$.PULocationID') IN ('UBIGINT', 'BIGINT') AND CAST(json_extract(j, '$.PULocationID') AS BIGINT) BETWEEN 1 AND 265) AND (json_type(j, '$.DOLocationID') IN ('UBIGINT', 'BIGINT') AND CAST(json_extract(j, '$.DOLocationID') AS BIGINT) BETWEEN 1 AND 265)) AS DOUBLE) / count(*)) * 100) AS DOUBLE) END, 0.0) AS percent,
  CASE WHEN coalesce(CASE WHEN count(*) > 0 THEN CAST(printf('%.2f', (CAST(count(*) FILTER (WHERE (json_type(j, '$.PULocationID') IN ('UBIGINT', 'BIGINT') AND CAST(json_extract(j, '$.PULocationID') AS BIGINT) BETWEEN 1 AND 265) AND (json_type(j, '$.DOLocationID') IN ('UBIGINT', 'BIGINT') AND CAST(json_extract(j, '$.DOLocationID') AS BIGINT) BETWEEN 1 AND 265)) AS DOUBLE) / count(*)) * 100) AS DOUBLE) END, 0.0) >= 99 THEN 'pass' ELSE 'fail' END AS status
FROM rows
