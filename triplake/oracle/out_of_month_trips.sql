-- Raw trips whose pickup falls outside the month of their file.
SELECT
  source_month,
  source_row,
  strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month,
  CASE WHEN tpep_pickup_datetime < CAST(source_month || '-01' AS TIMESTAMP) THEN 'early' ELSE 'late' END AS direction
FROM trip_records
WHERE strftime(tpep_pickup_datetime, '%Y-%m') <> source_month
