"""Profiles of raw and clean trips and audits of the zone lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake import schemas
from triplake.operators.dimensions import small_side
from triplake.operators.silver import clean_trips
from triplake.session import cut_lineage

QUANTILES = [0.5, 0.9, 0.99]


def duplicate_trip_profile(trips: DataFrame) -> DataFrame:
    """Per source month: value combinations sent two or more times, and the
    rows beyond the first of each.

    Grouping treats nulls as equal and ignores ``source_row``. Nearly all rows
    are unique, so their hashes are counted first, which takes a fraction of
    the memory. Only rows that share a hash are compared by value.
    """
    keys = ["source_month", *schemas.TRIP_COLUMNS]
    # A hash skips nulls, so it is told where they are.
    hashed = trips.select(*keys, F.xxhash64(*keys, *[F.isnull(c) for c in keys]).alias("_hash"))
    shared = cut_lineage(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n >= 2").select("_hash"))
    repeated = (hashed.join(small_side(shared), "_hash", "left_semi")
                .groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).filter("_n >= 2")
                .select("source_month", F.lit(1).alias("_group"), (F.col("_n") - 1).alias("_surplus")))
    months = trips.select("source_month").distinct().select(
        "source_month", F.lit(0).alias("_group"), F.lit(0).cast("long").alias("_surplus"))
    return repeated.unionByName(months).groupBy(F.col("source_month").alias("month")).agg(
        F.sum("_group").alias("repeated_groups"), F.sum("_surplus").alias("surplus_rows"))


def fare_distance_quantiles(trips: DataFrame, quantiles: list[float] | None = None,
                            accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of fare, distance and duration per month of silver trips.

    ``percentile_approx`` keeps a mergeable sketch per group, so the work is
    spread over all tasks whatever the month sizes; its rank error is
    1 / accuracy.
    """
    qs = quantiles or QUANTILES
    silver = clean_trips(trips, keep=["source_month"])
    arr = F.array(*[F.lit(q) for q in qs])
    agg = silver.groupBy(F.col("source_month").alias("month")).agg(
        F.percentile_approx("fare_amount", arr, accuracy).alias("fare"),
        F.percentile_approx("trip_distance", arr, accuracy).alias("dist"),
        F.percentile_approx(F.col("trip_minutes").cast("double"), arr, accuracy).alias("mins"),
    )
    zipped = agg.select("month", F.explode(F.arrays_zip(arr.alias("q"), F.col("fare").alias("f"),
                                                        F.col("dist").alias("d"),
                                                        F.col("mins").alias("m"))).alias("z"))
    return zipped.select(
        "month",
        F.col("z.q").cast("double").alias("q"),
        F.col("z.f").alias("fare_amount"),
        F.col("z.d").alias("trip_distance"),
        F.col("z.m").alias("trip_minutes"),
    )


def zone_lookup_audit(zones: DataFrame) -> DataFrame:
    """Lookup defects that change join results.

    ``repeated_id``: an id listed more than once (rows = times listed).
    ``shared_name``: a (borough, zone) pair under two or more distinct ids
    (rows = distinct ids).
    """
    repeated = (zones.groupBy("location_id").agg(F.count(F.lit(1)).alias("rows"))
                .filter(F.col("rows") > 1)
                .select(F.lit("repeated_id").alias("kind"),
                        F.col("location_id").cast("string").alias("subject"), "rows"))
    shared = (zones.groupBy("borough", "zone")
              .agg(F.count_distinct("location_id").alias("rows"))
              .filter(F.col("rows") >= 2)
              .select(F.lit("shared_name").alias("kind"),
                      F.concat(F.coalesce("borough", F.lit("")), F.lit(" / "),
                               F.coalesce("zone", F.lit(""))).alias("subject"),
                      "rows"))
    return repeated.unionByName(shared)
