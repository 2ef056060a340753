-- The five rules over the typed 2025-08 source rows.
WITH t AS (SELECT * FROM trip_records WHERE source_month = '2025-08'),
p AS (
  SELECT count(*) AS n,
    CASE WHEN count(*) > 0 THEN CAST(printf('%.2f', (CAST(count(*) FILTER (WHERE VendorID IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL AND trip_distance IS NOT NULL AND fare_amount IS NOT NULL AND total_amount IS NOT NULL) AS DOUBLE) / count(*)) * 100) AS DOUBLE) ELSE 0.0 END AS pc,
    CASE WHEN count(*) > 0 THEN CAST(printf('%.2f', (CAST(count(*) FILTER (WHERE (trip_distance IS NOT NULL AND NOT isnan(trip_distance) AND trip_distance >= 0) AND (fare_amount IS NOT NULL AND NOT isnan(fare_amount) AND fare_amount >= 0) AND (total_amount IS NOT NULL AND NOT isnan(total_amount) AND total_amount >= 0)) AS DOUBLE) / count(*)) * 100) AS DOUBLE) ELSE 0.0 END AS pa,
    CASE WHEN count(*) > 0 THEN CAST(printf('%.2f', (CAST(count(*) FILTER (WHERE PULocationID BETWEEN 1 AND 265 AND DOLocationID BETWEEN 1 AND 265) AS DOUBLE) / count(*)) * 100) AS DOUBLE) ELSE 0.0 END AS pz,
    CASE WHEN count(*) > 0 THEN CAST(printf('%.2f', (CAST(count(*) FILTER (WHERE strftime(tpep_pickup_datetime, '%Y-%m') = '2025-08') AS DOUBLE) / count(*)) * 100) AS DOUBLE) ELSE 0.0 END AS pm
  FROM t
)
SELECT 'Row count' AS name, CAST(n AS VARCHAR) AS current_value, CASE WHEN n >= 3500000 THEN 'pass' ELSE 'fail' END AS status FROM p
UNION ALL SELECT 'Completeness of key columns', CAST(pc AS VARCHAR) || '%', CASE WHEN pc >= 99 THEN 'pass' ELSE 'fail' END FROM p
UNION ALL SELECT 'Validity of amount and distance values', CAST(pa AS VARCHAR) || '%', CASE WHEN pa >= 90 THEN 'pass' ELSE 'fail' END FROM p
UNION ALL SELECT 'Validity of taxi zone IDs', CAST(pz AS VARCHAR) || '%', CASE WHEN pz >= 99 THEN 'pass' ELSE 'fail' END FROM p
UNION ALL SELECT 'Pickup month consistency', CAST(pm AS VARCHAR) || '%', CASE WHEN pm >= 99 THEN 'pass' ELSE 'fail' END FROM p
