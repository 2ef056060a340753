-- Rows of 2025-08 as they come back from their envelopes (chunk 5000, message 1000).
WITH indexed AS (
  SELECT *, row_number() OVER (ORDER BY source_row) - 1 AS i
  FROM trip_records WHERE source_month = '2025-08'
)
SELECT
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
    cbd_congestion_fee,
    CAST((i // 5000) * 5 + (i % 5000) // 1000 + 1 AS BIGINT) AS batch_id,
    CAST(i - ((i // 5000) * 5000 + ((i % 5000) // 1000) * 1000) AS INTEGER) AS record_index
FROM indexed
