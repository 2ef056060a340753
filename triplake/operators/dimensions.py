"""Small dimension tables and the size check that guards broadcasting them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows a lookup may hold and still be shipped whole to every executor.
DEFAULT_BROADCAST_ROWS = 1_000_000

# Payment codes and their names; any other code has no name.
PAYMENT_DESCRIPTIONS = [
    (1, "Credit Card"),
    (2, "Cash"),
    (3, "No Charge"),
    (4, "Dispute"),
    (5, "Unknown"),
    (6, "Voided"),
]


def small_side(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    The count runs on the (small) lookup itself. A larger table is returned
    unmarked, so the join falls back to a shuffle join, where adaptive
    execution still splits skewed keys.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def payment_dimension(spark: SparkSession) -> DataFrame:
    """The six named payment codes as (payment_type bigint, description string)."""
    return spark.createDataFrame(PAYMENT_DESCRIPTIONS, "payment_type bigint, description string")
