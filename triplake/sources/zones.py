"""The zone lookup CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake import schemas


def read_zone_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the lookup with its header, every column as text, padding kept.

    Spark raises when the file is missing.
    """
    return (spark.read.schema(schemas.ZONE_CSV_SCHEMA)
            .option("header", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST")
            .csv(path))
