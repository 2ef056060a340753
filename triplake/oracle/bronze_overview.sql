-- Trips and mean distance and total over the partition's uncleaned rows.
WITH rows AS (
  SELECT file_path, line_no, CAST(line AS JSON) AS j
  FROM bronze_lines
  WHERE starts_with(file_path, 'yellow/2025-08/') AND NOT regexp_full_match(line, '\s*')
)
SELECT count(*) AS trips,
       avg(CASE WHEN json_type(j, '$.trip_distance') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND NOT isnan(CAST(json_extract(j, '$.trip_distance') AS DOUBLE)) THEN CAST(json_extract(j, '$.trip_distance') AS DOUBLE) END) AS avg_trip_distance,
       avg(CASE WHEN json_type(j, '$.total_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND NOT isnan(CAST(json_extract(j, '$.total_amount') AS DOUBLE)) THEN CAST(json_extract(j, '$.total_amount') AS DOUBLE) END) AS avg_total_amount
FROM rows
