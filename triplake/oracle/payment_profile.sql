-- Trips and mean total per raw payment type.
WITH rows AS (
  SELECT file_path, line_no, CAST(line AS JSON) AS j
  FROM bronze_lines
  WHERE starts_with(file_path, 'yellow/2025-08/') AND NOT regexp_full_match(line, '\s*')
)
SELECT CASE WHEN json_type(j, '$.payment_type') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.payment_type') AS BIGINT) END AS payment_type,
       count(*) AS trips,
       avg(CASE WHEN json_type(j, '$.total_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND NOT isnan(CAST(json_extract(j, '$.total_amount') AS DOUBLE)) THEN CAST(json_extract(j, '$.total_amount') AS DOUBLE) END) AS avg_total_amount
FROM rows
GROUP BY 1
