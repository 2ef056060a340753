"""Estimating a trip's fare from what is known when it starts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake.operators.dimensions import small_side

#: Trips of a distance band that make its median fare worth using.
MIN_TRIPS = 20


def _finite(value: Column) -> Column:
    """The value, or null if it is no positive finite number."""
    return F.when((value > 0) & (value < float("inf")), value)


def _band(distance: Column) -> Column:
    """Quarter miles up to ten miles, whole miles up to a hundred; null beyond."""
    return (F.when(distance < 10, F.round(distance * 4) / 4)
            .when(distance < 100, F.round(distance))).cast("double")


def estimate_fares(trained: DataFrame, trips: DataFrame) -> DataFrame:
    """``trips`` with ``estimated_fare``, learnt from the clean trips ``trained``.

    A trip is expected to cost the median fare of trained trips of about its
    distance. Where too few are known, the median fare per mile decides, and
    without a usable distance the median fare. An estimate depends on nothing
    but the trained trips and the trip's own distance, so it is always there
    unless nothing could be learnt. Medians are exact and taken over whole
    cents, so a group's state is bounded however many trips it has.
    """
    known = (trained.select(_finite(F.col("trip_distance")).alias("distance"),
                            _finite(F.round("fare_amount", 2)).alias("fare"))
             .filter("distance IS NOT NULL AND fare IS NOT NULL"))
    bands = (known.groupBy(_band(F.col("distance")).alias("_band"))
             .agg(F.median("fare").alias("_usual"), F.count(F.lit(1)).alias("_trips"))
             .filter((F.col("_trips") >= MIN_TRIPS) & F.col("_band").isNotNull()).drop("_trips"))
    overall = known.agg(F.median("fare").alias("_fare"),
                        F.median(F.round(F.col("fare") / F.col("distance"), 2)).alias("_per_mile"))
    fare, per_mile = overall.first()
    distance = F.col("trip_distance")
    return (trips.withColumn("_band", _band(distance)).join(small_side(bands), "_band", "left")
            .withColumn("estimated_fare", F.coalesce(
                "_usual", _finite(distance * F.lit(per_mile).cast("double")), F.lit(fare).cast("double")))
            .drop("_band", "_usual"))
