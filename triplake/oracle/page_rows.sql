-- One page (offset 10000, limit 5000) of the 2025-08 file in file order.
WITH indexed AS (
  SELECT *, row_number() OVER (ORDER BY source_row) - 1 AS row_index
  FROM trip_records WHERE source_month = '2025-08'
)
SELECT
    row_index,
    CAST(VendorID AS BIGINT) AS VendorID,
    tpep_pickup_datetime,
    tpep_dropoff_datetime,
    CAST(passenger_count AS BIGINT) AS passenger_count,
    trip_distance,
    CAST(RatecodeID AS BIGINT) AS RatecodeID,
    store_and_fwd_flag,
    CAST(PULocationID AS BIGINT) AS PULocationID,
    CAST(DOLocationID AS BIGINT) AS DOLocationID,
    CAST(payment_type AS BIGINT) AS payment_type,
    fare_amount,
    extra,
    mta_tax,
    tip_amount,
    tolls_amount,
    improvement_surcharge,
    total_amount,
    congestion_surcharge,
    Airport_fee,
    cbd_congestion_fee
FROM indexed
WHERE row_index >= 10000 AND row_index < 15000
