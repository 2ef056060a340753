-- Share of rows with all eight key fields present.
WITH rows AS (
  SELECT file_path, line_no, CAST(line AS JSON) AS j
  FROM bronze_lines
  WHERE starts_with(file_path, 'yellow/2025-08/') AND NOT regexp_full_match(line, '\s*')
)
SELECT
  count(*) FILTER (WHERE (json_type(j, '$.VendorID') IS NOT NULL AND json_type(j, '$.VendorID') <> 'NULL' AND NOT (json_type(j, '$.VendorID') = 'VARCHAR' AND json_extract_string(j, '$.VendorID') = '')) AND (json_type(j, '$.tpep_pickup_datetime') IS NOT NULL AND json_type(j, '$.tpep_pickup_datetime') <> 'NULL' AND NOT (json_type(j, '$.tpep_pickup_datetime') = 'VARCHAR' AND json_extract_string(j, '$.tpep_pickup_datetime') = '')) AND (json_type(j, '$.tpep_dropoff_datetime') IS NOT NULL AND json_type(j, '$.tpep_dropoff_datetime') <> 'NULL' AND NOT (json_type(j, '$.tpep_dropoff_datetime') = 'VARCHAR' AND json_extract_string(j, '$.tpep_dropoff_datetime') = '')) AND (json_type(j, '$.PULocationID') IS NOT NULL AND json_type(j, '$.PULocationID') <> 'NULL' AND NOT (json_type(j, '$.PULocationID') = 'VARCHAR' AND json_extract_string(j, '$.PULocationID') = '')) AND (json_type(j, '$.DOLocationID') IS NOT NULL AND json_type(j, '$.DOLocationID') <> 'NULL' AND NOT (json_type(j, '$.DOLocationID') = 'VARCHAR' AND json_extract_string(j, '$.DOLocationID') = '')) AND (json_type(j, '$.trip_distance') IS NOT NULL AND json_type(j, '$.trip_distance') <> 'NULL' AND NOT (json_type(j, '$.trip_distance') = 'VARCHAR' AND json_extract_string(j, '$.trip_distance') = '')) AND (json_type(j, '$.fare_amount') IS NOT NULL AND json_type(j, '$.fare_amount') <> 'NULL' AND NOT (json_type(j, '$.fare_amount') = 'VARCHAR' AND json_extract_string(j, '$.fare_amount') = '')) AND (json_type(j, '$.total_amount') IS NOT NULL AND json_type(j, '$.total_amount') <> 'NULL' AND NOT (json_type(j, '$.total_amount') = 'VARCHAR' AND json_extract_string(j, '$.total_amount') = ''))) AS valid_rows,
  count(*) AS rows,
  coalesce(CASE WHEN count(*) > 0 THEN CAST(printf('%.2f', (CAST(count(*) FILTER (WHERE (json_type(j, '$.VendorID') IS NOT NULL AND json_type(j, '$.VendorID') <> 'NULL' AND NOT (json_type(j, '$.VendorID') = 'VARCHAR' AND json_extract_string(j, '$.VendorID') = '')) AND (json_type(j, '$.tpep_pickup_datetime') IS NOT NULL AND json_type(j, '$.tpep_pickup_datetime') <> 'NULL' AND NOT (json_type(j, '$.tpep_pickup_datetime') = 'VARCHAR' AND json_extract_string(j, '$.tpep_pickup_datetime') = '')) AND (json_type(j, '$.tpep_dropoff_datetime') IS NOT NULL AND json_type(j, '$.tpep_dropoff_datetime') <> 'NULL' AND NOT (json_type(j, '$.tpep_dropoff_datetime') = 'VARCHAR' AND json_extract_string(j, '$.tpep_dropoff_datetime') = '')) AND (json_type(j, '$.PULocationID') IS NOT NULL AND json_type(j, '$.PULocationID') <> 'NULL' AND NOT (json_type(j, '$.PULocationID') = 'VARCHAR' AND json_extract_string(j, '$.PULocationID') = '')) AND (json_type(j, '$.DOLocationID') IS NOT NULL AND json_type(j, '$.DOLocationID') <> 'NULL' AND NOT (json_type(j, '$.DOLocationID') = 'VARCHAR' AND json_extract_string(j, '$.DOLocationID') = '')) AND (json_type(j, '$.trip_distance') IS NOT NULL AND json_type(j, '$.trip_distance') <> 'NULL' AND NOT (json_type(j, '$.trip_distance') = 'VARCHAR' AND json_extract_string(j, '$.trip_distance') = '')) AND (json_type(j, '$.fare_amount') IS NOT NULL AND json_type(j, '$.fare_amount') <> 'NULL' AND NOT (json_type(j, '$.fare_amount') = 'VARCHAR' AND json_extract_string(j, '$.fare_amount') = '')) AND (json_type(j, '$.total_amount') IS NOT NULL AND json_type(j, '$.total_amount') <> 'NULL' AND NOT (json_type(j, '$.total_amount') = 'VARCHAR' AND json_extract_string(j, '$.total_amount') = ''))) AS DOUBLE) / count(*)) * 100) AS DOUBLE) END, 0.0) AS percent,
  CASE WHEN coalesce(CASE WHEN count(*) > 0 THEN CAST(printf('%.2f', (CAST(count(*) FILTER (WHERE (json_type(j, '$.VendorID') IS NOT NULL AND json_type(j, '$.VendorID') <> 'NULL' AND NOT (json_type(j, '$.VendorID') = 'VARCHAR' AND json_extract_string(j, '$.VendorID') = '')) AND (json_type(j, '$.tpep_pickup_datetime') IS NOT NULL AND json_type(j, '$.tpep_pickup_datetime') <> 'NULL' AND NOT (json_type(j, '$.tpep_pickup_datetime') = 'VARCHAR' AND json_extract_string(j, '$.tpep_pickup_datetime') = '')) AND (json_type(j, '$.tpep_dropoff_datetime') IS NOT NULL AND json_type(j, '$.tpep_dropoff_datetime') <> 'NULL' AND NOT (json_type(j, '$.tpep_dropoff_datetime') = 'VARCHAR' AND json_extract_string(j, '$.tpep_dropoff_datetime') = '')) AND (json_type(j, '$.PULocationID') IS NOT NULL AND json_type(j, '$.PULocationID') <> 'NULL' AND NOT (json_type(j, '$.PULocationID') = 'VARCHAR' AND json_extract_string(j, '$.PULocationID') = '')) AND (json_type(j, '$.DOLocationID') IS NOT NULL AND json_type(j, '$.DOLocationID') <> 'NULL' AND NOT (json_type(j, '$.DOLocationID') = 'VARCHAR' AND json_extract_string(j, '$.DOLocationID') = '')) AND (json_type(j, '$.trip_distance') IS NOT NULL AND json_type(j, '$.trip_distance') <> 'NULL' AND NOT (json_type(j, '$.trip_distance') = 'VARCHAR' AND json_extract_string(j, '$.trip_distance') = '')) AND (json_type(j, '$.fare_amount') IS NOT NULL AND json_type(j, '$.fare_amount') <> 'NULL' AND NOT (json_type(j, '$.fare_amount') = 'VARCHAR' AND json_extract_string(j, '$.fare_amount') = '')) AND (json_type(j, '$.total_amount') IS NOT NULL AND json_type(j, '$.total_amount') <> 'NULL' AND NOT (json_type(j, '$.total_amount') = 'VARCHAR' AND json_extract_string(j, '$.total_amount') = ''))) AS DOUBLE) / count(*)) * 100) AS DOUBLE) END, 0.0) >= 99 THEN 'pass' ELSE 'fail' END AS status
FROM rows
