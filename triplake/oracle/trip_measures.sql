-- Per raw trip: durations, defaulted fee, revenue, fare per mile and the invalid flag.
SELECT
  source_month,
  source_row,
  datediff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) AS trip_minutes,
  CAST(datediff('second', date_trunc('second', tpep_pickup_datetime), date_trunc('second', tpep_dropoff_datetime)) AS DOUBLE) / 60.0 AS elapsed_minutes,
  coalesce(cbd_congestion_fee, 0.0) AS cbd_fee,
  fare_amount + tip_amount + tolls_amount + congestion_surcharge + coalesce(cbd_congestion_fee, 0.0) AS gross_revenue,
  fare_amount / NULLIF(trip_distance, 0) AS fare_per_mile,
  coalesce(trip_distance <= 0 OR fare_amount <= 0
      OR passenger_count NOT BETWEEN 1 AND 6
      OR datediff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) NOT BETWEEN 1 AND 240
      OR PULocationID IS NULL OR DOLocationID IS NULL, false) AS invalid_trip_flag
FROM trip_records
