"""Connected components of a link table, as repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.llm.common import saved


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def components(links: DataFrame) -> DataFrame:
    """Map every linked node to the smallest node it can reach.

    ``links`` has two columns of one type, ``a`` and ``b``; direction,
    repeats and self-links don't matter. Returns ``node`` and ``component``
    for every node with a link to another one.

    Each round points a node's larger neighbours, then its smaller ones, at
    the smallest node around it, which shortens long chains by about half.
    Rounds are kept in the checkpoint folder; only two numbers per round
    reach the driver.
    """
    links = saved(links.filter("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, _state(links)
    while now != before:
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        larger = larger.distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        joined = larger.join(lowest, "a")
        links = saved(joined.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                      .union(lowest.select("a", F.col("low").alias("b"))).distinct())
        before, now = now, _state(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
