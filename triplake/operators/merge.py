"""Refreshing silver months, and gold tables that follow from partial sums per month.

Silver is stored partitioned by ``source_month``; a refresh rewrites only the
listed month partitions (dynamic partition overwrite) and leaves the others
untouched. Each gold table is kept as partial sums of its groups per source
month, partitioned alike. A refresh replaces the sums of its months, and
reading the table adds up those of all months, so groups that share trips of
several months stay right without being looked up.

A month's sums are out of date if its silver files are newer. Every refresh
replaces all that are, so the next one completes one that died halfway.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from triplake.operators import gold
from triplake.operators.dimensions import payment_dimension
from triplake.operators.silver import clean_trips
from triplake.session import cut_lineage, path_exists


def write_months(rows: DataFrame, path: str, months: Sequence[str] | None = None) -> None:
    """Write a table partitioned by ``source_month``.

    ``months=None`` replaces the whole table. Otherwise ``rows`` holds the
    listed months, and only these are replaced; one without rows is emptied.
    """
    if months is None:
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
         .partitionBy("source_month").parquet(path))
        return
    written = Observation("written")
    (rows.observe(written, F.collect_set("source_month").alias("months"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("source_month").parquet(path))
    spark = rows.sparkSession
    nothing = spark.createDataFrame([], rows.drop("source_month").schema)
    for month in sorted(set(months) - _observed_months(written)):
        nothing.write.mode("overwrite").parquet(f"{path.rstrip('/')}/source_month={month}")


def _observed_months(written: Observation) -> set[str]:
    """Months seen while writing; at most the listed ones.

    An input without partitions reports no metrics; it wrote nothing.
    """
    try:
        return set(written.get["months"] or [])
    except Py4JJavaError:
        return set()


def write_silver(trips: DataFrame, path: str, months: Sequence[str] | None = None) -> None:
    """Write the clean trips of all months, or replace those of the listed ones."""
    source = trips if months is None else trips.filter(F.col("source_month").isin(list(months)))
    write_months(clean_trips(source, keep=["source_month"]), path, months)


def zone_hour_sums(silver: DataFrame, zones: DataFrame) -> DataFrame:
    """Sums of each source month's trips per zone-hour group."""
    return gold.with_pickup_zone(silver, zones).groupBy(
        "source_month", gold.pickup_hour().alias("pickup_hour"), "pickup_borough", "pickup_zone").agg(
        *gold.zone_hourly_aggregates()).drop("avg_miles")


def payment_day_sums(silver: DataFrame) -> DataFrame:
    """Sums of each source month's trips per pickup day and payment name."""
    names = F.broadcast(payment_dimension(silver.sparkSession))
    return silver.join(names, "payment_type", "left").groupBy(
        "source_month", gold.service_day().alias("service_day"), "description").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("gross_revenue").alias("revenue"),
        F.sum("fare_per_mile").alias("fares_per_mile"), F.count("fare_per_mile").alias("fares"))


#: The zone-hour gold table over the folder ``path`` of its sums.
ZONE_HOURLY_SQL = """
SELECT pickup_hour, pickup_borough, pickup_zone, sum(trips) AS trips, sum(passengers) AS passengers,
       sum(total_miles) AS total_miles, sum(total_miles) / sum(trips) AS avg_miles,
       sum(gross_revenue) AS gross_revenue, sum(congestion_fees) AS congestion_fees, sum(tips) AS tips,
       sum(jfk_trips) AS jfk_trips
FROM parquet.`{path}`
GROUP BY pickup_hour, pickup_borough, pickup_zone
"""

#: The payment-day gold table over the folder ``path`` of its sums.
PAYMENT_DAILY_SQL = """
SELECT service_day, description, sum(trips) AS trips, sum(revenue) AS revenue,
       sum(fares_per_mile) / nullif(sum(fares), 0) AS fare_per_mile
FROM parquet.`{path}`
GROUP BY service_day, description
"""


def months_out_of_date(spark: SparkSession, silver_path: str, sums_path: str) -> list[str]:
    """Months whose silver files were written after their sums, or that only one of the tables has."""
    def written(path: str) -> dict[str, object]:
        if not path_exists(spark, path):
            return {}
        files = spark.read.parquet(path).select("source_month", F.col("_metadata.file_modification_time").alias("at"))
        return {r[0]: r[1] for r in files.groupBy("source_month").agg(F.max("at")).collect()}

    silver, sums = written(silver_path), written(sums_path)
    return sorted(m for m in silver.keys() | sums.keys()
                  if m not in silver or m not in sums or silver[m] >= sums[m])


def update_sums(spark: SparkSession, silver_path: str, sums_path: str,
                summed: Callable[[DataFrame], DataFrame]) -> None:
    """Bring a gold table's sums up to date; months that silver didn't change are not read."""
    months = months_out_of_date(spark, silver_path, sums_path)
    if months:
        changed = spark.read.parquet(silver_path).filter(F.col("source_month").isin(months))
        # A month holds at most one row per hour (or day) and name, so one task writes it as one file.
        write_months(cut_lineage(summed(changed).repartition("source_month")), sums_path, months)


def refresh_months(spark: SparkSession, trips: DataFrame, zones: DataFrame, months: Sequence[str],
                   silver_path: str, zone_sums_path: str | None = None,
                   payment_sums_path: str | None = None) -> None:
    """Refresh the listed silver months, and the sums of the gold tables that are given."""
    write_silver(trips, silver_path, list(months))
    if zone_sums_path:
        update_sums(spark, silver_path, zone_sums_path, lambda silver: zone_hour_sums(silver, zones))
    if payment_sums_path:
        update_sums(spark, silver_path, payment_sums_path, payment_day_sums)
