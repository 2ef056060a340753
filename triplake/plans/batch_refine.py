"""The batch build: raw trip files and the zone lookup to bronze, silver and gold.

Seven relations are published under three catalog namespaces, each table
stored at an explicit path under ``root`` and replaced in full on every run:

- ``bronze.yellow_tripdata``: the raw rows unchanged, one schema for all months;
- ``silver.taxi_zones``: the normalised lookup;
- ``silver.yellow_tripdata_clean``: plausible trips with their measures;
- ``silver.data_quality_summary``: raw, invalid and silver row counts;
- ``gold.zone_hourly_metrics`` and ``gold.payment_type_metrics``;
- ``gold.latest_hourly_view``: a view over the saved zone-hour table.

Silver is written once and read back for gold, so the cleaning plan runs
once; both lookups are broadcast after a size check. Independent tables are
written as concurrent jobs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.operators import gold, silver
from triplake.sources.trips import bronze_copy, scan_parquet_glob
from triplake.sources.zones import read_zone_csv

LAYERS = ("bronze", "silver", "gold")
RELATIONS = [
    ("bronze", "yellow_tripdata"),
    ("silver", "taxi_zones"),
    ("silver", "yellow_tripdata_clean"),
    ("silver", "data_quality_summary"),
    ("gold", "zone_hourly_metrics"),
    ("gold", "payment_type_metrics"),
    ("gold", "latest_hourly_view"),
]


def _publish(df: DataFrame, layer: str, name: str, root: str) -> None:
    """Replace ``layer.name`` with ``df``, stored at an explicit path under ``root``."""
    (df.write.mode("overwrite").format("parquet")
     .option("path", f"{root}/{layer}/{name}")
     .saveAsTable(f"{layer}.{name}"))


def _publish_all(jobs: list[tuple[DataFrame, str, str]], root: str) -> None:
    """Write independent tables as concurrent Spark jobs of one application.

    Each write is its own job; submitting them together lets the scheduler
    fill the executors while another job is in its tail or commit phase.
    """
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        for f in [pool.submit(_publish, df, layer, name, root) for df, layer, name in jobs]:
            f.result()


def refine(spark: SparkSession, trips: DataFrame, raw_zones: DataFrame, root: str,
           days: int = 7, duration: str = "boundary") -> DataFrame:
    """Build every layer from ``trips`` (raw rows) and ``raw_zones``.

    Returns one row per relation: layer, relation and its row count after
    the run. Running it again on the same input replaces each relation and
    gives the same counts.
    """
    root = root.rstrip("/")
    for layer in LAYERS:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{root}/{layer}'")

    # Bronze is an unchanged copy of the raw rows, so silver and the summary
    # are computed from the same scan plan rather than from a re-read copy.
    _publish_all([
        (bronze_copy(trips), "bronze", "yellow_tripdata"),
        (silver.normalize_zones(raw_zones), "silver", "taxi_zones"),
        (silver.clean_trips(trips, duration=duration), "silver", "yellow_tripdata_clean"),
        (silver.data_quality_summary(trips), "silver", "data_quality_summary"),
    ], root)

    clean = spark.table("silver.yellow_tripdata_clean")
    zones = spark.table("silver.taxi_zones")
    _publish_all([
        (gold.zone_hourly_metrics(clean, zones), "gold", "zone_hourly_metrics"),
        (gold.payment_type_metrics(clean), "gold", "payment_type_metrics"),
    ], root)
    spark.sql(gold.LATEST_HOURLY_VIEW_SQL.format(
        kind="VIEW", view="gold.latest_hourly_view", table="gold.zone_hourly_metrics", days=days))

    # Counted from the saved relations, so the report shows their rows after
    # the run whatever tasks were retried while writing them.
    counts = [spark.table(f"{layer}.{name}").agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(layer).alias("layer"), F.lit(name).alias("relation"), "row_count")
              for layer, name in RELATIONS]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def refine_files(spark: SparkSession, trip_glob: str, zone_csv: str, root: str,
                 days: int = 7, duration: str = "boundary") -> DataFrame:
    """``refine`` over staged files; fails when no trip file or no zone file exists."""
    return refine(spark, scan_parquet_glob(spark, trip_glob), read_zone_csv(spark, zone_csv),
                  root, days=days, duration=duration)
