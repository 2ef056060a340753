"""The four trip datasets side by side: common columns, shares and speeds.

Each dataset's files name the same things differently (``lpep_pickup_datetime``,
``PUlocationID``, ``trip_miles``). The unified table gives them one name each and
leaves null what a dataset doesn't record.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.functions import measures as M
from triplake.operators.gold import service_day
from triplake.operators.silver import normalize_zones
from triplake.operators.dimensions import small_side

DATASETS = ("yellow", "green", "fhv", "fhvhv")

#: Common columns: type, and the source columns that may hold them, in lower case.
COMMON = {
    "pickup_ts": ("timestamp_ntz", ("tpep_pickup_datetime", "lpep_pickup_datetime", "pickup_datetime")),
    "dropoff_ts": ("timestamp_ntz", ("tpep_dropoff_datetime", "lpep_dropoff_datetime", "dropoff_datetime")),
    "pickup_location_id": ("bigint", ("pulocationid",)),
    "dropoff_location_id": ("bigint", ("dolocationid",)),
    "passenger_count": ("bigint", ("passenger_count",)),
    "trip_distance": ("double", ("trip_distance", "trip_miles")),
    "fare_amount": ("double", ("fare_amount", "base_passenger_fare")),
    "tip_amount": ("double", ("tip_amount", "tips")),
    "tolls_amount": ("double", ("tolls_amount", "tolls")),
    "congestion_surcharge": ("double", ("congestion_surcharge",)),
    "airport_fee": ("double", ("airport_fee",)),
    "cbd_congestion_fee": ("double", ("cbd_congestion_fee",)),
}


def common_columns(trips: DataFrame, dataset: str) -> DataFrame:
    """One dataset's rows under the common names; a column it lacks is null."""
    own = {c.lower(): c for c in trips.columns}

    def named(kind: str, sources: tuple[str, ...]) -> Column:
        found = next((F.col(own[s]) for s in sources if s in own), F.lit(None))
        return found.cast(kind)

    return trips.select(F.lit(dataset).alias("dataset"), "source_month", F.col("source_row").cast("long"),
                        *[named(*source).alias(name) for name, source in COMMON.items()])


def unify(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All rows of the given datasets with common columns, minutes and revenue."""
    parts = [common_columns(trips, dataset) for dataset, trips in tables.items()]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.withColumns({"trip_minutes": M.boundary_minutes("pickup_ts", "dropoff_ts"),
                             "gross_revenue": M.gross_revenue()})


def zone_daily_share(unified: DataFrame, zone_lookup: DataFrame) -> DataFrame:
    """Trips, revenue and share of all trips per pickup day, pickup zone name and dataset.

    Trips without a pickup time or a listed zone drop out; an id listed twice
    counts under each row. Shares are taken from the grouped counts, so no
    second pass over the trips is needed.
    """
    zones = small_side(normalize_zones(zone_lookup).select(
        "location_id", F.col("borough").alias("pickup_borough"), F.col("zone").alias("pickup_zone")))
    keys = ["service_day", "pickup_borough", "pickup_zone"]
    daily = (unified.filter("pickup_ts IS NOT NULL")
             .join(zones, F.col("pickup_location_id") == F.col("location_id"))
             .groupBy(service_day().alias("service_day"), *keys[1:], "dataset")
             .agg(F.count(F.lit(1)).alias("trips"), F.sum("gross_revenue").alias("gross_revenue")))
    # A group holds one row for each dataset.
    per_zone = daily.groupBy(*keys).agg(F.sum("trips").alias("_all"), F.collect_list(
        F.struct("dataset", "trips", "gross_revenue")).alias("_each"))
    return per_zone.select(*keys, "_all", F.inline("_each")).select(
        *keys, "dataset", "trips", "gross_revenue", (F.col("trips") / F.col("_all")).alias("trip_share"))


def with_speed(trips: DataFrame) -> DataFrame:
    """``trips`` with ``speed`` in miles per hour; null without a positive duration and a distance."""
    seconds = F.timestamp_diff("SECOND", F.date_trunc("second", "tpep_pickup_datetime"),
                               F.date_trunc("second", "tpep_dropoff_datetime"))
    known = (seconds > 0) & (F.col("trip_distance") >= 0) & ~F.isnan("trip_distance")
    return trips.withColumn("speed", F.when(known, F.col("trip_distance") * 3600 / seconds))


def speed_outliers(with_speeds: DataFrame, lowest: float = 1, highest: float = 80) -> DataFrame:
    """Trips slower than ``lowest`` or faster than ``highest`` miles per hour."""
    return (with_speeds.filter((F.col("speed") < lowest) | (F.col("speed") > highest))
            .select("source_month", "source_row", "speed"))


def speed_profile(with_speeds: DataFrame, lowest: float = 1, highest: float = 80) -> DataFrame:
    """Trips, timed trips and outliers per source month and vendor."""
    return with_speeds.groupBy("source_month", F.col("VendorID").cast("long").alias("VendorID")).agg(
        F.count(F.lit(1)).alias("trips"), F.count("speed").alias("timed_trips"),
        F.count_if(F.col("speed") < lowest).alias("too_slow"),
        F.count_if(F.col("speed") > highest).alias("too_fast"), F.max("speed").alias("top_speed"))


def demand_forecast(zone_hours: DataFrame, start: str, split: str, days: int = 7) -> DataFrame:
    """Expected and actual trips per zone name for every hour of the ``days`` from ``split``.

    ``zone_hours`` is the zone-hour gold table. A zone is expected to see its
    mean trips at that hour of the day over the training days, ``start`` to
    ``split``, raised or lowered by how busy that day of the week was overall.
    Only zones with a trip in training are forecast; hours without trips
    count.
    """
    keys = ["pickup_borough", "pickup_zone"]
    first, last = F.lit(start).cast("timestamp_ntz"), F.lit(split).cast("timestamp_ntz")
    trained = zone_hours.filter((F.col("pickup_hour") >= first) & (F.col("pickup_hour") < last))
    n_days = F.datediff(last, first)

    all_days = zone_hours.sparkSession.range(1).select(
        F.explode(F.sequence(F.to_date(first), F.date_sub(F.to_date(last), 1))).alias("day"))
    busy = (all_days.groupBy(F.dayofweek("day").alias("weekday")).agg(F.count(F.lit(1)).alias("_days"))
            .join(trained.groupBy(F.dayofweek("pickup_hour").alias("weekday")).agg(F.sum("trips").alias("_trips")),
                  "weekday", "left"))
    # At most seven rows.
    per_weekday = {r["weekday"]: ((r["_trips"] or 0), r["_days"]) for r in busy.collect()}
    mean = sum(t for t, _ in per_weekday.values()) / max(sum(d for _, d in per_weekday.values()), 1)
    factor = F.create_map(*[F.lit(x) for day in range(1, 8) for x in (
        day, (lambda t, d: t / d / mean if mean and d else 1.0)(*per_weekday.get(day, (0, 0))))])

    usual = (trained.groupBy(*keys, F.hour("pickup_hour").alias("hour")).agg(F.sum("trips").alias("_trips"))
             .groupBy(*keys).agg(F.map_from_entries(F.collect_list(F.struct("hour", "_trips"))).alias("_by_hour")))
    hours = F.sequence(last, last + F.make_dt_interval(F.lit(days)) - F.expr("INTERVAL 1 HOUR"),
                       F.expr("INTERVAL 1 HOUR"))
    expected = usual.select(*keys, "_by_hour", F.explode(hours).alias("pickup_hour")).select(
        *keys, "pickup_hour",
        (F.coalesce(F.try_element_at("_by_hour", F.hour("pickup_hour")), F.lit(0)) / n_days
         * factor[F.dayofweek("pickup_hour")]).alias("predicted_trips"))
    actual = zone_hours.filter((F.col("pickup_hour") >= last)
                               & (F.col("pickup_hour") < last + F.make_dt_interval(F.lit(days)))).select(
        *[F.col(c).alias(f"_{c}") for c in keys], F.col("pickup_hour").alias("_hour"), "trips")
    same = F.col("pickup_hour") == F.col("_hour")
    for c in keys:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return expected.join(actual, same, "left").select(
        *keys, "pickup_hour", "predicted_trips", F.coalesce("trips", F.lit(0)).alias("actual_trips"))
