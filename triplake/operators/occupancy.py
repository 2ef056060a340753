"""How many trips are under way at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions import measures as M


def trips_under_way_hourly(unified: DataFrame) -> DataFrame:
    """Most trips under way at one instant, when that was, and vehicle hours, per dataset and hour.

    A trip counts from its pickup until just before its dropoff; trips outside
    one to 240 minutes are left out. Trips are cut at full hours, so an hour
    needs no other. Starts and ends are added up per instant before they are
    shuffled, and running counts are taken minute by minute, so a busy hour is
    never gathered in one task.
    """
    hour = F.expr("INTERVAL 1 HOUR")
    timed = unified.filter(F.col("trip_minutes").between(M.MIN_MINUTES, M.MAX_MINUTES))
    last = F.date_trunc("hour", F.col("dropoff_ts") - F.expr("INTERVAL 1 MICROSECOND")).cast("timestamp_ntz")
    first = F.date_trunc("hour", "pickup_ts").cast("timestamp_ntz")
    parts = timed.select("dataset", "pickup_ts", "dropoff_ts", F.explode(
        F.sequence(first, last, hour)).alias("hour_start"))
    begin = F.greatest("pickup_ts", "hour_start")
    end = F.least(F.col("dropoff_ts"), F.col("hour_start") + hour)
    changes = parts.select("dataset", "hour_start", F.inline(F.array(
        F.struct(begin.alias("ts"), F.lit(1).alias("change"),
                 F.timestamp_diff("MICROSECOND", begin, end).alias("micros")),
        F.struct(end.alias("ts"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("micros")))))

    keys = ["dataset", "hour_start"]
    instants = (changes.filter(F.col("ts") < F.col("hour_start") + hour)
                .groupBy(*keys, "ts").agg(F.sum("change").alias("change"), F.sum("micros").alias("micros"))
                .withColumn("minute", F.minute("ts")))
    within = Window.partitionBy(*keys, "minute").orderBy("ts")
    # One row a minute: what the minute reaches at most, and the change over all of it.
    minutes = (instants.withColumn("under_way", F.sum("change").over(within))
               .groupBy(*keys, "minute").agg(
                   F.max("under_way").alias("most"), F.min_by("ts", F.struct(-F.col("under_way"), "ts")).alias("ts"),
                   F.sum("change").alias("change"), F.sum("micros").alias("micros")))
    before = Window.partitionBy(*keys).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    level = F.col("most") + F.coalesce(F.sum("change").over(before), F.lit(0))
    return minutes.withColumn("level", level).groupBy(*keys).agg(
        F.max("level").alias("peak_trips"),
        F.min_by("ts", F.struct(-F.col("level"), "ts")).alias("peak_ts"),
        (F.sum("micros") / 3_600_000_000).alias("vehicle_hours"))
