"""Silver layer: normalised zones, per-trip measures, clean trips and load summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from triplake import schemas
from triplake.functions import measures as M
from triplake.functions.formatting import year_month

DURATION_RULES = ("boundary", "elapsed")


def normalize_zones(raw: DataFrame) -> DataFrame:
    """Integer id, names with leading and trailing spaces removed, snake case.

    Only the space character is trimmed; case, inner spaces and other
    characters are kept. Repeated ids stay repeated.
    """
    return raw.select(
        F.col("LocationID").cast("int").alias("location_id"),
        F.trim(F.col("Borough")).alias("borough"),
        F.trim(F.col("Zone")).alias("zone"),
        F.trim(F.col("service_zone")).alias("service_zone"),
    )


def _minutes(duration: str) -> Column:
    if duration == "boundary":
        return M.boundary_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    if duration == "elapsed":
        return M.elapsed_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    raise ValueError(f"duration must be one of {DURATION_RULES}, not {duration!r}")


def trip_measures(trips: DataFrame) -> DataFrame:
    """Duration, revenue, fare per mile and the invalid flag for every raw row."""
    minutes = M.boundary_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return trips.select(
        "source_month",
        "source_row",
        minutes.alias("trip_minutes"),
        M.elapsed_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime").alias("elapsed_minutes"),
        M.default_cbd_fee().alias("cbd_fee"),
        M.gross_revenue().alias("gross_revenue"),
        M.fare_per_mile().alias("fare_per_mile"),
        M.is_invalid(minutes).alias("invalid_trip_flag"),
    )


def clean_trips(trips: DataFrame, duration: str = "boundary",
                keep: list[str] | None = None) -> DataFrame:
    """The silver trip table: plausible trips with renamed, defaulted columns
    and derived measures.

    A null in any test drops the row; repeated rows stay. ``duration``
    chooses minute boundaries (``boundary``) or elapsed seconds over 60
    (``elapsed``). Columns named in ``keep`` are carried through after the
    silver columns.
    """
    minutes = _minutes(duration)
    base = trips.withColumn("trip_minutes", minutes)
    kept = base.filter(M.is_clean(F.col("trip_minutes")))
    cols = []
    for c in schemas.TRIP_COLUMNS:
        target = schemas.SILVER_RENAMES.get(c, c)
        if c == "cbd_congestion_fee":
            cols.append(M.default_cbd_fee(c).alias(target))
        else:
            cols.append(F.col(c).alias(target))
    cols += [
        F.col("trip_minutes"),
        M.gross_revenue().alias("gross_revenue"),
        M.fare_per_mile().alias("fare_per_mile"),
        M.is_invalid(F.col("trip_minutes")).alias("invalid_trip_flag"),
    ]
    cols += [F.col(c) for c in (keep or [])]
    return kept.select(*cols)


def _summary_counts(minutes: Column) -> list[Column]:
    return [
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(M.is_invalid(minutes)).alias("invalid_bronze_rows"),
        F.count_if(F.coalesce(M.is_clean(minutes), F.lit(False))).alias("silver_rows"),
    ]


def data_quality_summary(trips: DataFrame, now: Column | None = None) -> DataFrame:
    """One load-summary row: generation time, raw, definitely invalid and silver rows.

    All three counts come from one aggregation over the raw rows; a row
    whose only problem is a null is neither invalid nor silver.
    """
    minutes = M.boundary_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    generated = now if now is not None else F.current_timestamp()
    return trips.agg(*_summary_counts(minutes)).select(
        generated.alias("generated_at"), "bronze_rows", "invalid_bronze_rows", "silver_rows")


def monthly_load_summary(trips: DataFrame) -> DataFrame:
    """Raw, definitely invalid, silver and out-of-month rows per source month."""
    minutes = M.boundary_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    return trips.groupBy(F.col("source_month").alias("month")).agg(
        *_summary_counts(minutes),
        F.count_if(year_month("tpep_pickup_datetime") != F.col("source_month"))
        .alias("out_of_month_rows"),
    )


def out_of_month_trips(trips: DataFrame) -> DataFrame:
    """Raw trips whose pickup lies outside the month of their file."""
    start = F.to_timestamp_ntz(F.concat(F.col("source_month"), F.lit("-01")))
    pickup_month = year_month("tpep_pickup_datetime")
    return trips.filter(pickup_month != F.col("source_month")).select(
        "source_month",
        "source_row",
        pickup_month.alias("pickup_month"),
        F.when(F.col("tpep_pickup_datetime") < start, F.lit("early"))
        .otherwise(F.lit("late")).alias("direction"),
    )
