-- Value combinations sent more than once per month, and the surplus rows.
WITH combos AS (
  SELECT source_month, count(*) AS n
  FROM trip_records
  GROUP BY source_month, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge, Airport_fee, cbd_congestion_fee
)
SELECT source_month AS month,
       count(*) FILTER (WHERE n >= 2) AS repeated_groups,
       CAST(coalesce(sum(n - 1) FILTER (WHERE n >= 2), 0) AS BIGINT) AS surplus_rows
FROM combos
GROUP BY source_month
