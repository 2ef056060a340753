"""Gold layer: zone-hour and payment-day metrics, the trailing view and
zone-based explorations.

Lookups are joined by broadcast after a size check, so the hot pickup
zones never concentrate in one shuffle partition; aggregations combine
partially before their single shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplake.operators.dimensions import payment_dimension, small_side

ZONE_HOURLY_KEYS = ["pickup_hour", "pickup_borough", "pickup_zone"]
ZONE_HOURLY_COLUMNS = [*ZONE_HOURLY_KEYS, "trips", "passengers", "total_miles", "avg_miles",
                       "gross_revenue", "congestion_fees", "tips", "jfk_trips"]
PAYMENT_DAILY_KEYS = ["service_day", "description"]


def pickup_hour(ts="pickup_ts"):
    return F.date_trunc("hour", F.col(ts)).cast("timestamp_ntz")


def service_day(ts="pickup_ts"):
    return F.date_trunc("day", F.col(ts)).cast("timestamp_ntz")


def zone_hourly_aggregates() -> list:
    return [
        F.count(F.lit(1)).alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        F.sum("trip_distance").alias("total_miles"),
        F.avg("trip_distance").alias("avg_miles"),
        F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("cbd_congestion_fee").alias("congestion_fees"),
        F.sum("tip_amount").alias("tips"),
        F.count_if(F.col("RatecodeID") == 2).alias("jfk_trips"),
    ]


def with_pickup_zone(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Inner join of trips to the lookup row(s) of their pickup zone id.

    A trip whose id has no lookup row drops out; an id listed twice yields
    the trip once under each row.
    """
    z = small_side(zones.select(
        F.col("location_id"), F.col("borough").alias("pickup_borough"),
        F.col("zone").alias("pickup_zone")))
    return silver.join(z, silver["PULocationID"] == z["location_id"], "inner")


def zone_hourly_metrics(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, passengers, miles, revenue, fees, tips and airport-rate trips per
    pickup hour and pickup zone name."""
    joined = with_pickup_zone(silver, zones)
    return joined.groupBy(pickup_hour().alias("pickup_hour"), "pickup_borough", "pickup_zone").agg(
        *zone_hourly_aggregates())


def payment_type_metrics(silver: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Trips, revenue and mean fare per mile per pickup day and payment name.

    Unlisted and null codes share one null-named group per day.
    """
    spark = spark or silver.sparkSession
    dim = F.broadcast(payment_dimension(spark))
    joined = silver.join(dim, "payment_type", "left")
    return joined.groupBy(service_day().alias("service_day"), "description").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("gross_revenue").alias("revenue"),
        F.avg("fare_per_mile").alias("fare_per_mile"),
    )


def latest_hourly(gold: DataFrame, days: int = 7) -> DataFrame:
    """Rows of the trailing ``days`` days, anchored on the table's latest hour.

    The anchor is a scalar subquery over the same table, so a view built on
    this plan follows later changes to the table.
    """
    anchor = gold.agg(F.max("pickup_hour") - F.make_dt_interval(F.lit(days))).scalar()
    return gold.filter(F.col("pickup_hour") >= anchor)


LATEST_HOURLY_VIEW_SQL = """
CREATE OR REPLACE {kind} {view} AS
SELECT *
FROM {table}
WHERE pickup_hour >= (SELECT max(pickup_hour) - make_dt_interval({days}) FROM {table})
"""


def trips_without_zone(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Silver trips per pickup id that no lookup row names."""
    z = small_side(zones.select("location_id").filter(F.col("location_id").isNotNull()).distinct())
    missing = silver.join(z, silver["PULocationID"] == z["location_id"], "left_anti")
    return missing.groupBy("PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("gross_revenue").alias("gross_revenue"))


def pickup_dropoff_zone_pairs(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, miles and revenue per pickup and dropoff zone name pair."""
    pu = small_side(zones.select(F.col("location_id").alias("pu_id"),
                                 F.col("borough").alias("pickup_borough"),
                                 F.col("zone").alias("pickup_zone")))
    do = small_side(zones.select(F.col("location_id").alias("do_id"),
                                 F.col("borough").alias("dropoff_borough"),
                                 F.col("zone").alias("dropoff_zone")))
    joined = (silver.select("PULocationID", "DOLocationID", "trip_distance", "gross_revenue")
              .join(pu, F.col("PULocationID") == F.col("pu_id"), "inner")
              .join(do, F.col("DOLocationID") == F.col("do_id"), "inner"))
    return joined.groupBy("pickup_borough", "pickup_zone", "dropoff_borough", "dropoff_zone").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_distance").alias("total_miles"),
        F.sum("gross_revenue").alias("gross_revenue"),
    )


def dropoff_zone_hourly_metrics(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, passengers, miles, revenue and tips per dropoff hour and dropoff zone name.

    The arrival-side twin of the zone-hour table: trips are joined to the
    lookup row(s) of their dropoff id (inner), so unmatched ids drop out and
    ids listed twice count once under each row.
    """
    z = small_side(zones.select(
        F.col("location_id"), F.col("borough").alias("dropoff_borough"),
        F.col("zone").alias("dropoff_zone")))
    joined = silver.join(z, silver["DOLocationID"] == z["location_id"], "inner")
    return joined.groupBy(pickup_hour("dropoff_ts").alias("dropoff_hour"), "dropoff_borough",
                          "dropoff_zone").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        F.sum("trip_distance").alias("total_miles"),
        F.avg("trip_distance").alias("avg_miles"),
        F.sum("gross_revenue").alias("gross_revenue"),
        F.sum("tip_amount").alias("tips"),
    )


AIRPORT_SERVICE_ZONE = "Airports"


def airport_trip_profile(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup day: trips from and to airport zones, flat-rate airport trips and
    their revenue.

    Airport zones are the lookup rows whose service zone is 'Airports'. A
    trip touching an airport at both ends counts once in ``airport_trips``
    and in both ``pickups`` and ``dropoffs``. Days without airport trips
    have no row.
    """
    ids = small_side(zones.filter(F.col("service_zone") == AIRPORT_SERVICE_ZONE)
                     .select(F.col("location_id").cast("long").alias("_id")).distinct())
    pu = ids.select(F.col("_id").alias("_pu_id"), F.lit(True).alias("_from_airport"))
    do = ids.select(F.col("_id").alias("_do_id"), F.lit(True).alias("_to_airport"))
    flagged = (silver.select("pickup_ts", "PULocationID", "DOLocationID", "RatecodeID",
                             "gross_revenue")
               .join(pu, F.col("PULocationID") == F.col("_pu_id"), "left")
               .join(do, F.col("DOLocationID") == F.col("_do_id"), "left")
               .withColumn("_from_airport", F.coalesce("_from_airport", F.lit(False)))
               .withColumn("_to_airport", F.coalesce("_to_airport", F.lit(False)))
               .filter(F.col("_from_airport") | F.col("_to_airport")))
    return flagged.groupBy(service_day().alias("service_day")).agg(
        F.count(F.lit(1)).alias("airport_trips"),
        F.count_if("_from_airport").alias("pickups"),
        F.count_if("_to_airport").alias("dropoffs"),
        F.count_if(F.col("RatecodeID") == 2).alias("flat_rate_trips"),
        F.sum("gross_revenue").alias("gross_revenue"),
    )


def top_revenue_zones_daily(silver: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pickup zone names with the most gross revenue on each pickup day.

    Trips are named through the pickup-zone join of the zone-hour table. Ties
    are broken by more trips, then by borough and zone name; groups whose
    revenue is null rank last. The ranking window is partitioned by day, so
    one window partition holds at most one row per zone name.
    """
    daily = with_pickup_zone(silver, zones).groupBy(
        service_day().alias("service_day"), "pickup_borough", "pickup_zone").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("gross_revenue").alias("gross_revenue"))
    order = Window.partitionBy("service_day").orderBy(
        F.desc_nulls_last("gross_revenue"), F.desc("trips"),
        F.asc_nulls_first("pickup_borough"), F.asc_nulls_first("pickup_zone"))
    ranked = daily.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= k).select(
        "service_day", F.col("rank").cast("int").alias("rank"), "pickup_borough", "pickup_zone",
        "trips", "gross_revenue")
