-- Zone-hour figures of plausible high-volume trips per company, with the mean wait from request to pickup.
WITH silver AS (
  SELECT * FROM fhvhv_trip_records
  WHERE trip_miles > 0 AND base_passenger_fare > 0
    AND datediff('minute', pickup_datetime, dropoff_datetime) BETWEEN 1 AND 240
    AND PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
)
SELECT
  CAST(date_trunc('hour', pickup_datetime) AS TIMESTAMP) AS pickup_hour,
  trim(Borough, ' ') AS pickup_borough,
  trim(Zone, ' ') AS pickup_zone,
  hvfhs_license_num,
  count(*) AS trips,
  sum(trip_miles) AS total_miles,
  sum(base_passenger_fare) AS passenger_fares,
  sum(tips) AS tips,
  sum(driver_pay) AS driver_pay,
  avg(epoch_us(pickup_datetime) - epoch_us(request_datetime))
    FILTER (request_datetime <= pickup_datetime) / 1e6 AS avg_wait_seconds
FROM silver
JOIN zone_lookup ON PULocationID = CAST(LocationID AS INTEGER)
GROUP BY ALL
