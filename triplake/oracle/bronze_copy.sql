-- Every raw row unchanged, integers widened.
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
    source_month
FROM trip_records
