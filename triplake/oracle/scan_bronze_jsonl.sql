-- Typed trip rows of the 2025-08 partition, by JSON kind.
WITH rows AS (
  SELECT file_path, line_no, CAST(line AS JSON) AS j
  FROM bronze_lines
  WHERE starts_with(file_path, 'yellow/2025-08/') AND NOT regexp_full_match(line, '\s*')
)
SELECT file_path, line_no,
  CASE WHEN json_type(j, '$.VendorID') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.VendorID') AS BIGINT) END AS VendorID,
  CASE WHEN json_type(j, '$.tpep_pickup_datetime') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.tpep_pickup_datetime'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?') THEN try_cast(json_extract_string(j, '$.tpep_pickup_datetime') AS TIMESTAMP) END AS tpep_pickup_datetime,
  CASE WHEN json_type(j, '$.tpep_dropoff_datetime') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.tpep_dropoff_datetime'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?') THEN try_cast(json_extract_string(j, '$.tpep_dropoff_datetime') AS TIMESTAMP) END AS tpep_dropoff_datetime,
  CASE WHEN json_type(j, '$.passenger_count') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.passenger_count') AS BIGINT) END AS passenger_count,
  CASE WHEN json_type(j, '$.trip_distance') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.trip_distance') AS DOUBLE) END AS trip_distance,
  CASE WHEN json_type(j, '$.RatecodeID') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.RatecodeID') AS BIGINT) END AS RatecodeID,
  CASE WHEN json_type(j, '$.store_and_fwd_flag') = 'VARCHAR' THEN json_extract_string(j, '$.store_and_fwd_flag') END AS store_and_fwd_flag,
  CASE WHEN json_type(j, '$.PULocationID') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.PULocationID') AS BIGINT) END AS PULocationID,
  CASE WHEN json_type(j, '$.DOLocationID') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.DOLocationID') AS BIGINT) END AS DOLocationID,
  CASE WHEN json_type(j, '$.payment_type') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(j, '$.payment_type') AS BIGINT) END AS payment_type,
  CASE WHEN json_type(j, '$.fare_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.fare_amount') AS DOUBLE) END AS fare_amount,
  CASE WHEN json_type(j, '$.extra') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.extra') AS DOUBLE) END AS extra,
  CASE WHEN json_type(j, '$.mta_tax') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.mta_tax') AS DOUBLE) END AS mta_tax,
  CASE WHEN json_type(j, '$.tip_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.tip_amount') AS DOUBLE) END AS tip_amount,
  CASE WHEN json_type(j, '$.tolls_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.tolls_amount') AS DOUBLE) END AS tolls_amount,
  CASE WHEN json_type(j, '$.improvement_surcharge') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.improvement_surcharge') AS DOUBLE) END AS improvement_surcharge,
  CASE WHEN json_type(j, '$.total_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.total_amount') AS DOUBLE) END AS total_amount,
  CASE WHEN json_type(j, '$.congestion_surcharge') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.congestion_surcharge') AS DOUBLE) END AS congestion_surcharge,
  CASE WHEN json_type(j, '$.Airport_fee') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.Airport_fee') AS DOUBLE) END AS Airport_fee,
  CASE WHEN json_type(j, '$.cbd_congestion_fee') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(json_extract(j, '$.cbd_congestion_fee') AS DOUBLE) END AS cbd_congestion_fee
FROM rows
