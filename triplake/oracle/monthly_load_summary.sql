-- Raw, definitely invalid, silver and out-of-month rows per source month.
SELECT
  source_month AS month,
  count(*) AS bronze_rows,
  count(*) FILTER (WHERE coalesce(trip_distance <= 0 OR fare_amount <= 0
      OR passenger_count NOT BETWEEN 1 AND 6
      OR datediff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) NOT BETWEEN 1 AND 240
      OR PULocationID IS NULL OR DOLocationID IS NULL, false)) AS invalid_bronze_rows,
  count(*) FILTER (WHERE coalesce(trip_distance > 0 AND fare_amount > 0 AND passenger_count BETWEEN 1 AND 6
      AND datediff('minute', tpep_pickup_datetime, tpep_dropoff_datetime) BETWEEN 1 AND 240
      AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL, false)) AS silver_rows,
  count(*) FILTER (WHERE strftime(tpep_pickup_datetime, '%Y-%m') <> source_month) AS out_of_month_rows
FROM trip_records
GROUP BY source_month
