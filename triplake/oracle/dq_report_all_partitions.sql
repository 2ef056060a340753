-- Every bronze partition scored against its own month; unparseable partitions flagged.
WITH lines AS (
  SELECT split_part(file_path, '/', 1) AS dataset, split_part(file_path, '/', 2) AS month,
         modified_at, line, NOT regexp_full_match(line, '\s*') AS is_row
  FROM bronze_lines
),
flagged AS (
  SELECT dataset, month, max(modified_at) AS last_modified,
         bool_or(is_row AND NOT json_valid(line)) AS error
  FROM lines GROUP BY 1, 2
),
rows AS (
  SELECT l.dataset, l.month, CAST(l.line AS JSON) AS j
  FROM lines l JOIN flagged f USING (dataset, month)
  WHERE l.is_row AND NOT f.error
),
stats AS (
  SELECT dataset, month, count(*) AS n,
    count(*) FILTER (WHERE (json_type(j, '$.VendorID') IS NOT NULL AND json_type(j, '$.VendorID') <> 'NULL' AND NOT (json_type(j, '$.VendorID') = 'VARCHAR' AND json_extract_string(j, '$.VendorID') = '')) AND (json_type(j, '$.tpep_pickup_datetime') IS NOT NULL AND json_type(j, '$.tpep_pickup_datetime') <> 'NULL' AND NOT (json_type(j, '$.tpep_pickup_datetime') = 'VARCHAR' AND json_extract_string(j, '$.tpep_pickup_datetime') = '')) AND (json_type(j, '$.tpep_dropoff_datetime') IS NOT NULL AND json_type(j, '$.tpep_dropoff_datetime') <> 'NULL' AND NOT (json_type(j, '$.tpep_dropoff_datetime') = 'VARCHAR' AND json_extract_string(j, '$.tpep_dropoff_datetime') = '')) AND (json_type(j, '$.PULocationID') IS NOT NULL AND json_type(j, '$.PULocationID') <> 'NULL' AND NOT (json_type(j, '$.PULocationID') = 'VARCHAR' AND json_extract_string(j, '$.PULocationID') = '')) AND (json_type(j, '$.DOLocationID') IS NOT NULL AND json_type(j, '$.DOLocationID') <> 'NULL' AND NOT (json_type(j, '$.DOLocationID') = 'VARCHAR' AND json_extract_string(j, '$.DOLocationID') = '')) AND (json_type(j, '$.trip_distance') IS NOT NULL AND json_type(j, '$.trip_distance') <> 'NULL' AND NOT (json_type(j, '$.trip_distance') = 'VARCHAR' AND json_extract_string(j, '$.trip_distance') = '')) AND (json_type(j, '$.fare_amount') IS NOT NULL AND json_type(j, '$.fare_amount') <> 'NULL' AND NOT (json_type(j, '$.fare_amount') = 'VARCHAR' AND json_extract_string(j, '$.fare_amount') = '')) AND (json_type(j, '$.total_amount') IS NOT NULL AND json_type(j, '$.total_amount') <> 'NULL' AND NOT (json_type(j, '$.total_amount') = 'VARCHAR' AND json_extract_string(j, '$.total_amount') = ''))) AS c,
    count(*) FILTER (WHERE (json_type(j, '$.trip_distance') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND NOT isnan(CAST(json_extract(j, '$.trip_distance') AS DOUBLE)) AND CAST(json_extract(j, '$.trip_distance') AS DOUBLE) >= 0) AND (json_type(j, '$.fare_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND NOT isnan(CAST(json_extract(j, '$.fare_amount') AS DOUBLE)) AND CAST(json_extract(j, '$.fare_amount') AS DOUBLE) >= 0) AND (json_type(j, '$.total_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') AND NOT isnan(CAST(json_extract(j, '$.total_amount') AS DOUBLE)) AND CAST(json_extract(j, '$.total_amount') AS DOUBLE) >= 0)) AS a,
    count(*) FILTER (WHERE (json_type(j, '$.PULocationID') IN ('UBIGINT', 'BIGINT') AND CAST(json_extract(j, '$.PULocationID') AS BIGINT) BETWEEN 1 AND 265) AND (json_type(j, '$.DOLocationID') IN ('UBIGINT', 'BIGINT') AND CAST(json_extract(j, '$.DOLocationID') AS BIGINT) BETWEEN 1 AND 265)) AS z,
    count(*) FILTER (WHERE (json_type(j, '$.tpep_pickup_datetime') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.tpep_pickup_datetime'), '\d{4}-\d{2}-\d{2}(?:[T ](?:[01]\d|2[0-3])(?::[0-5]\d(?::[0-5]\d(?:[.,]\d{1,6})?)?)?(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d(?::?[0-5]\d(?:\.\d{1,6})?)?)?)?)?') AND try_strptime(substr(json_extract_string(j, '$.tpep_pickup_datetime'), 1, 10), '%Y-%m-%d') IS NOT NULL AND substr(json_extract_string(j, '$.tpep_pickup_datetime'), 1, 7) = month)) AS m
  FROM rows GROUP BY 1, 2
),
pcts AS (
  SELECT f.dataset, f.month, f.error, f.last_modified, coalesce(s.n, 0) AS n,
    CASE WHEN coalesce(s.n, 0) > 0 THEN CAST(printf('%.2f', (CAST(s.c AS DOUBLE) / s.n) * 100) AS DOUBLE) ELSE 0.0 END AS pc,
    CASE WHEN coalesce(s.n, 0) > 0 THEN CAST(printf('%.2f', (CAST(s.a AS DOUBLE) / s.n) * 100) AS DOUBLE) ELSE 0.0 END AS pa,
    CASE WHEN coalesce(s.n, 0) > 0 THEN CAST(printf('%.2f', (CAST(s.z AS DOUBLE) / s.n) * 100) AS DOUBLE) ELSE 0.0 END AS pz,
    CASE WHEN coalesce(s.n, 0) > 0 THEN CAST(printf('%.2f', (CAST(s.m AS DOUBLE) / s.n) * 100) AS DOUBLE) ELSE 0.0 END AS pm
  FROM flagged f LEFT JOIN stats s USING (dataset, month)
)
SELECT dataset, month, error,
  CASE WHEN NOT error THEN n END AS rows,
  CASE WHEN NOT error THEN pc END AS completeness,
  CASE WHEN NOT error THEN pa END AS amount_validity,
  CASE WHEN NOT error THEN pz END AS zone_validity,
  CASE WHEN NOT error THEN pm END AS month_consistency,
  CASE WHEN NOT error THEN strftime(last_modified AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S') || '+00:00' END AS last_update,
  CASE WHEN NOT error THEN CAST((n < 3500000)::INT + (pc < 99)::INT + (pa < 90)::INT + (pz < 99)::INT + (pm < 99)::INT AS INTEGER) END AS failed_rules
FROM pcts
