"""How far the values of each field moved from one source month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake import schemas

MEASURES = schemas.DOUBLE_COLUMNS
CODES = schemas.INTEGER_COLUMNS + schemas.STRING_COLUMNS


def _month_pairs(trips: DataFrame) -> DataFrame:
    """Per month with an earlier one and field: both null shares and how many values are compared."""
    fields = [*CODES, *MEASURES]
    months = trips.groupBy("source_month").agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(c) for c in fields])
    rows = sorted(months.collect(), key=lambda r: r["source_month"])  # one row a month
    pairs = [(now["source_month"], c, then["source_month"],
              (now["_rows"] - now[c]) / now["_rows"], (then["_rows"] - then[c]) / then["_rows"],
              now["_rows" if c in CODES else c], then["_rows" if c in CODES else c])
             for then, now in zip(rows, rows[1:]) for c in fields]
    return trips.sparkSession.createDataFrame(
        pairs, "month string, field string, previous_month string, null_share double, previous_null_share double, "
               "_n long, _previous_n long")


def month_drift_report(trips: DataFrame) -> DataFrame:
    """Null shares and drift of every field but the timestamps, per month with an earlier one.

    Drift is 0 for equal months and at most 1. For distances and amounts it is
    the greatest difference between the two months' cumulative shares, null if
    a month has no value; for codes and flags it is half the summed difference
    of each value's share, null being a value too. Rows are counted per value
    before the shuffle.
    """
    pairs = _month_pairs(trips)
    values = [F.struct(F.lit(c).alias("field"), F.col(c).cast("string").alias("code"),
                       F.lit(None).cast("double").alias("measure")) for c in CODES]
    values += [F.struct(F.lit(c).alias("field"), F.lit(None).cast("string").alias("code"),
                        F.col(c).alias("measure")) for c in MEASURES]
    counts = (trips.select("source_month", F.inline(F.array(*values)))
              .filter(F.col("field").isin(CODES) | F.col("measure").isNotNull())
              .groupBy("source_month", "field", "code", "measure").agg(F.count(F.lit(1)).alias("rows")))

    key = ["month", "field"]
    sizes = pairs.select(*key, "previous_month", "_n", "_previous_n")
    # A month's counts serve twice: as its own and as those before the next month.
    per_value = (counts.join(F.broadcast(sizes), "field")
                 .filter(F.col("source_month").isin(F.col("month"), F.col("previous_month")))
                 .groupBy(*key, "_n", "_previous_n", "code", "measure").agg(
                     F.sum(F.when(F.col("source_month") == F.col("month"), F.col("rows")).otherwise(0)).alias("now"),
                     F.sum(F.when(F.col("source_month") != F.col("month"), F.col("rows")).otherwise(0)).alias("then")))
    apart = F.abs(F.try_divide("now", "_n") - F.try_divide("then", "_previous_n"))
    codes = per_value.filter(F.col("field").isin(CODES)).groupBy(*key).agg((F.sum(apart) / 2).alias("drift"))
    measures = _cumulative(per_value.filter(F.col("field").isin(MEASURES)), key).groupBy(*key).agg(
        F.max(apart).alias("drift"))
    return pairs.drop("_n", "_previous_n").join(codes.union(measures), key, "left").select(
        *key, "previous_month", "null_share", "previous_null_share", "drift")


def _cumulative(per_value: DataFrame, key: list[str]) -> DataFrame:
    """``now`` and ``then`` summed over all values up to each one.

    Values are summed within their whole number, then the sums of the whole
    numbers below are added, so no task orders all values of a field. NaN
    comes last.
    """
    whole = F.when(F.isnan("measure"), F.lit(2**63 - 1)).otherwise(F.floor("measure"))
    rows = per_value.withColumn("_whole", whole)
    below = Window.partitionBy(*key).orderBy("_whole").rowsBetween(Window.unboundedPreceding, -1)
    bases = rows.groupBy(*key, "_whole").agg(F.sum("now").alias("now"), F.sum("then").alias("then")).select(
        *key, "_whole", *[F.coalesce(F.sum(c).over(below), F.lit(0)).alias(f"_{c}") for c in ("now", "then")])
    within = Window.partitionBy(*key, "_whole").orderBy("measure")
    return rows.join(bases, [*key, "_whole"]).withColumns(
        {c: F.col(f"_{c}") + F.sum(c).over(within) for c in ("now", "then")})
