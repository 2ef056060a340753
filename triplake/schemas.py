"""Schemas and column lists shared by the readers and operators."""

from __future__ import annotations

from pyspark.sql import types as T

# The twenty trip columns of the monthly source files, in file order.
TRIP_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "passenger_count",
    "trip_distance",
    "RatecodeID",
    "store_and_fwd_flag",
    "PULocationID",
    "DOLocationID",
    "payment_type",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "Airport_fee",
    "cbd_congestion_fee",
]

INTEGER_COLUMNS = ["VendorID", "passenger_count", "RatecodeID", "PULocationID",
                   "DOLocationID", "payment_type"]
TIMESTAMP_COLUMNS = ["tpep_pickup_datetime", "tpep_dropoff_datetime"]
STRING_COLUMNS = ["store_and_fwd_flag"]
DOUBLE_COLUMNS = [c for c in TRIP_COLUMNS
                  if c not in INTEGER_COLUMNS + TIMESTAMP_COLUMNS + STRING_COLUMNS]


def _trip_type(name: str) -> T.DataType:
    if name in INTEGER_COLUMNS:
        return T.LongType()
    if name in TIMESTAMP_COLUMNS:
        return T.TimestampNTZType()
    if name in STRING_COLUMNS:
        return T.StringType()
    return T.DoubleType()


# One explicit schema across months: integer columns are widened to bigint,
# so months written with 32-bit and 64-bit integers read alike, and a column
# missing from an older month reads as null.
TRIP_SCHEMA = T.StructType([T.StructField(c, _trip_type(c), True) for c in TRIP_COLUMNS])

TRIP_RECORD_SCHEMA = T.StructType(
    TRIP_SCHEMA.fields
    + [T.StructField("source_month", T.StringType(), True),
       T.StructField("source_row", T.LongType(), True)]
)

# The raw zone lookup, every column read as text.
ZONE_CSV_SCHEMA = T.StructType([
    T.StructField("LocationID", T.StringType(), True),
    T.StructField("Borough", T.StringType(), True),
    T.StructField("Zone", T.StringType(), True),
    T.StructField("service_zone", T.StringType(), True),
])

# One message of the ingest topic as a consumer reads it.
QUEUE_MESSAGE_SCHEMA = T.StructType([
    T.StructField("msg_offset", T.LongType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("msg_partition", T.IntegerType(), True),
    T.StructField("msg_key", T.StringType(), True),
    T.StructField("broker_ts", T.TimestampType(), True),
    T.StructField("value", T.StringType(), True),
])

# One line of a landed bronze JSON Lines file.
BRONZE_LINE_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType(), True),
    T.StructField("line_no", T.IntegerType(), True),
    T.StructField("modified_at", T.TimestampType(), True),
    T.StructField("line", T.StringType(), True),
])

# One acknowledgement the producer received from the broker.
PUBLISH_LOG_SCHEMA = T.StructType([
    T.StructField("ack_offset", T.LongType(), True),
    T.StructField("run_id", T.StringType(), True),
    T.StructField("dataset", T.StringType(), True),
    T.StructField("month", T.StringType(), True),
    T.StructField("batch_id", T.LongType(), True),
    T.StructField("row_count", T.LongType(), True),
    T.StructField("acked_at", T.TimestampType(), True),
])

# Silver column names: timestamps renamed, airport fee in lower case.
SILVER_RENAMES = {
    "tpep_pickup_datetime": "pickup_ts",
    "tpep_dropoff_datetime": "dropoff_ts",
    "Airport_fee": "airport_fee",
}
SILVER_BASE_COLUMNS = [SILVER_RENAMES.get(c, c) for c in TRIP_COLUMNS]
SILVER_COLUMNS = SILVER_BASE_COLUMNS + ["trip_minutes", "gross_revenue", "fare_per_mile",
                                        "invalid_trip_flag"]

# Key fields the completeness rule requires on every landed record.
KEY_COLUMNS = [
    "VendorID",
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "PULocationID",
    "DOLocationID",
    "trip_distance",
    "fare_amount",
    "total_amount",
]

# Envelope fields without which a queue message cannot be landed.
ENVELOPE_REQUIRED = ["dataset", "month", "batch_id", "records"]
