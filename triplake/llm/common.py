"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.session import shared_dir
from triplake.sources.tables import table_path


# Texts passed to Python at a time; long ones would otherwise fill a worker's memory.
BATCH_ROWS = 2_000


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of a staging folder; the session passes its rows to Python in small batches."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))
    return spark.read.parquet(table_path(data_dir, name))


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder.

    A lost executor or a retried task reads the files again instead of
    repeating the work. Spark removes them with the session's cleaner when
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


def text_bytes(text: str | Column = "text") -> Column:
    """A text column as UTF-8 bytes; null becomes the empty string."""
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(column.cast("string"), F.lit("")).cast("binary")
