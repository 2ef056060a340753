"""Staged input tables kept as one Parquet dataset per table in a folder.

A staging folder holds ``trip_records``, ``zone_lookup``, ``queue_messages``,
``bronze_lines`` and ``publish_log``. Readers apply explicit schemas so a
file written with narrower integer types, or one lacking a column, reads the
same way as the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from triplake import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_trip_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw trip rows of every month, with ``source_month`` and ``source_row``."""
    return spark.read.schema(schemas.TRIP_RECORD_SCHEMA).parquet(table_path(data_dir, "trip_records"))


def read_dataset(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Raw trip rows of any dataset with the columns of its own files."""
    if dataset == "yellow":
        return read_trip_records(spark, data_dir)
    return spark.read.parquet(table_path(data_dir, f"{dataset}_trip_records"))


def read_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw zone lookup, all text."""
    return spark.read.schema(schemas.ZONE_CSV_SCHEMA).parquet(table_path(data_dir, "zone_lookup"))


def read_queue_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retained messages of the ingest topic."""
    return spark.read.schema(schemas.QUEUE_MESSAGE_SCHEMA).parquet(
        table_path(data_dir, "queue_messages"))


def read_bronze_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of landed bronze files: file_path, line_no, modified_at, line."""
    return spark.read.schema(schemas.BRONZE_LINE_SCHEMA).parquet(table_path(data_dir, "bronze_lines"))


def read_publish_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Producer acknowledgements, one row per send."""
    return spark.read.schema(schemas.PUBLISH_LOG_SCHEMA).parquet(table_path(data_dir, "publish_log"))
