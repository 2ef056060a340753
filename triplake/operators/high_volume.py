"""Silver, gold and shared-ride figures of the high-volume for-hire trips.

These trips have no passenger count or payment type, but record when a ride was
requested and what its driver earned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions import measures as M
from triplake.operators.gold import pickup_hour, with_pickup_zone


def clean_trips(trips: DataFrame) -> DataFrame:
    """Plausible trips with all their source columns and ``trip_minutes``.

    A trip needs a positive distance and fare, one to 240 minutes and both
    zone ids; a null in any of these drops it.
    """
    minutes = M.boundary_minutes("pickup_datetime", "dropoff_datetime")
    return trips.withColumn("trip_minutes", minutes).filter(
        (F.col("trip_miles") > 0) & (F.col("base_passenger_fare") > 0)
        & F.col("trip_minutes").between(M.MIN_MINUTES, M.MAX_MINUTES)
        & F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())


def zone_hourly_metrics(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, miles, fares, tips, pay and mean wait per pickup hour, zone name and company.

    The wait runs from request to pickup; trips requested after their pickup
    have none.
    """
    waited = F.timestamp_diff("MICROSECOND", F.col("request_datetime"), F.col("pickup_datetime"))
    return with_pickup_zone(silver, zones).groupBy(
        pickup_hour("pickup_datetime").alias("pickup_hour"), "pickup_borough", "pickup_zone", "hvfhs_license_num").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("trip_miles").alias("total_miles"),
        F.sum("base_passenger_fare").alias("passenger_fares"),
        F.sum("tips").alias("tips"),
        F.sum("driver_pay").alias("driver_pay"),
        (F.avg(F.when(waited >= 0, waited)) / 1_000_000).alias("avg_wait_seconds"))


def refine(trips: DataFrame, zones: DataFrame, root: str) -> DataFrame:
    """Write ``<root>/silver`` and ``<root>/zone_hourly_metrics``, replacing both; the gold rows."""
    spark, root = trips.sparkSession, root.rstrip("/")
    clean_trips(trips).write.mode("overwrite").parquet(f"{root}/silver")
    gold = zone_hourly_metrics(spark.read.parquet(f"{root}/silver"), zones)
    gold.write.mode("overwrite").parquet(f"{root}/zone_hourly_metrics")
    return spark.read.parquet(f"{root}/zone_hourly_metrics")


def _is_set(flag: str) -> Column:
    return F.coalesce(F.upper(F.trim(flag)) == "Y", F.lit(False))


def shared_ride_profile(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips, shared requests, matches among them and their rate per month and pickup zone name."""
    requested = _is_set("shared_request_flag")
    counts = with_pickup_zone(trips, zones).groupBy(
        F.col("source_month").alias("month"), "pickup_borough", "pickup_zone").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count_if(requested).alias("shared_requests"),
        F.count_if(requested & _is_set("shared_match_flag")).alias("shared_matches"))
    return counts.withColumn("match_rate", F.try_divide("shared_matches", "shared_requests"))
