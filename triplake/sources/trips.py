"""Monthly trip files: glob scans, scans by dataset and month, and pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake import schemas
from triplake.functions.ranking import with_position

# A monthly source file (or a folder of part files) named <dataset>_tripdata_<yyyy-MM>.parquet.
FILE_NAME_PATTERN = r"/([a-z]+)_tripdata_(\d{4}-\d{2})\.parquet(?:/[^/]*)?$"

# Positions in one part file; the bits above number the parts of a month.
PART_BITS = 36


def scan_parquet_glob(spark: SparkSession, pattern: str) -> DataFrame:
    """Every monthly file matching ``pattern`` as one table, duplicates kept.

    The explicit schema widens integer columns across months. Spark raises
    when no file matches.
    """
    return (
        spark.read.schema(schemas.TRIP_SCHEMA).parquet(pattern)
        .withColumn("source_month",
                    F.regexp_extract(F.col("_metadata.file_path"), FILE_NAME_PATTERN, 2))
    )


def monthly_file_paths(root: str, dataset: str, months: Sequence[str]) -> list[str]:
    return [f"{root.rstrip('/')}/{dataset}_tripdata_{m}.parquet" for m in months]


def scan_monthly_files(spark: SparkSession, root: str, dataset: str,
                       months: Sequence[str]) -> DataFrame:
    """Read ``<dataset>_tripdata_<month>.parquet`` for the listed months.

    Rows are labelled with ``dataset`` and ``month`` taken from the file name.
    Yellow trips are read under one schema across months, other datasets with
    the columns of their own files.
    """
    reader = spark.read.schema(schemas.TRIP_SCHEMA) if dataset == "yellow" else spark.read
    return (
        reader.parquet(*monthly_file_paths(root, dataset, months))
        .withColumn("dataset", F.regexp_extract(F.col("_metadata.file_path"), FILE_NAME_PATTERN, 1))
        .withColumn("month", F.regexp_extract(F.col("_metadata.file_path"), FILE_NAME_PATTERN, 2))
    )


def read_source_months(spark: SparkSession, root: str, dataset: str, months: Sequence[str]) -> DataFrame:
    """Monthly files as the staged trip tables hold them: with ``source_month`` and ``source_row``.

    ``source_row`` is the row's position in its file, which Parquet readers
    know without counting. If a month is a folder of part files, these follow
    one another by name, each in a range of its own. Pages can be read and
    messages cut straight from the result.
    """
    rows = scan_monthly_files(spark, root, dataset, months)
    parts: dict[str, list[str]] = {}
    for path in sorted(rows.inputFiles()):
        folder, _, name = path.rpartition("/")
        parts.setdefault(folder, []).append(name)
    later = {name: i for names in parts.values() for i, name in enumerate(names) if i}
    row = F.col("_metadata.row_index")
    if later:
        numbers = F.create_map(*[F.lit(x) for item in later.items() for x in item])
        row += F.shiftleft(F.coalesce(numbers[F.col("_metadata.file_name")], F.lit(0)).cast("long"), PART_BITS)
    return rows.withColumn("source_row", row).withColumnRenamed("month", "source_month").drop("dataset")


def scan_dataset_months(trips: DataFrame, dataset: str, months: Sequence[str]) -> DataFrame:
    """Rows of the listed months of a staged trip table, labelled.

    A listed month without rows contributes nothing. The month filter reaches
    the Parquet scan as a pushed ``In`` predicate.
    """
    return trips.filter(F.col("source_month").isin(list(months))).select(
        *schemas.TRIP_COLUMNS, F.lit(dataset).alias("dataset"),
        F.col("source_month").alias("month"))


def bronze_copy(trips: DataFrame) -> DataFrame:
    """The twenty source columns unchanged plus ``source_month``."""
    return trips.select(*schemas.TRIP_COLUMNS, "source_month")


def source_row_counts(trips: DataFrame, dataset: str = "yellow") -> DataFrame:
    """Rows per monthly file, repeated rows included."""
    return (trips.groupBy(F.col("source_month").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(dataset).alias("dataset"), "month", "rows"))


def with_row_index(trips: DataFrame) -> DataFrame:
    """Add ``row_index``: the 0-based file position of each row within its month."""
    return with_position(trips, "source_month", "source_row", "row_index")


def page_rows(trips: DataFrame, month: str, limit: int, offset: int) -> DataFrame:
    """One page of a month in file order: rows with offset <= row_index < offset + limit."""
    indexed = with_position(trips.filter(F.col("source_month") == month), "source_month",
                            "source_row", "row_index", within=(offset, offset + limit))
    return (indexed.filter((F.col("row_index") >= offset) & (F.col("row_index") < offset + limit))
            .select("row_index", *schemas.TRIP_COLUMNS))
