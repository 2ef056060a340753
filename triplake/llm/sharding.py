"""Assign documents to storage shards through a weighted hash tree.

Shards hang under racks and racks under regions. A document descends the
tree: on each level every child draws a number from the document's key and
the child's name, divided by the child's weight, and the smallest draw wins.
Changing a weight only changes that child's own draws, so documents move
between subtrees only where a weight changed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from triplake.llm.common import read, text_bytes

# Ranges of the key's hash that are numbered on their own within a shard.
SLOT_RANGES = 4096


class Shard(NamedTuple):
    """A leaf of the tree. A shard of weight 2 takes twice the documents of one of weight 1."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(regions: int = 4, racks: int = 2, shards: int = 2) -> list[Shard]:
    """A balanced tree of equal shards, numbered from 0."""
    leaves = [(f"region-{i}", f"region-{i}/rack-{j}")
              for i in range(regions) for j in range(racks) for _ in range(shards)]
    return [Shard(region, rack, n) for n, (region, rack) in enumerate(leaves)]


def grow(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """``tree`` with one more shard, which opens a region of its own.

    No other subtree's weight changes, so documents move into the new shard
    and nowhere else. A shard added to an existing rack would also draw
    documents to its siblings.
    """
    number = max((s.number for s in tree), default=-1) + 1
    return [*tree, Shard(f"region-of-{number}", f"region-of-{number}/rack-0", number, weight)]


def _children(pairs: dict[str, float]) -> Column:
    """An array of (name, weight), leaving out children without weight."""
    return F.array(*[F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"))
                     for name, weight in sorted(pairs.items()) if weight > 0])


def _winner(key: Column, children: Column) -> Column:
    """The child with the smallest weighted draw for ``key``."""
    def draw(child: Column) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11)
        return F.struct((-F.log((bits + 0.5) / float(2 ** 53)) / child["weight"]).alias("draw"),
                        child["name"].alias("name"))
    return F.array_min(F.transform(children, draw))["name"]


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """The shard number of a document, decided by its key and the tree alone.

    Null keys share one shard. A tree without weight is an error.
    """
    regions: dict[str, float] = {}
    racks: dict[str, dict[str, float]] = {}
    shards: dict[str, dict[str, float]] = {}
    for s in tree:
        if s.weight <= 0:
            continue
        regions[s.region] = regions.get(s.region, 0.0) + s.weight
        of_region = racks.setdefault(s.region, {})
        of_region[s.rack] = of_region.get(s.rack, 0.0) + s.weight
        shards.setdefault(s.rack, {})[str(s.number)] = s.weight
    if not regions:
        raise ValueError("the tree has no shard with a positive weight")

    def below(level: dict[str, dict[str, float]], parent: Column) -> Column:
        entries = [x for name, kids in sorted(level.items()) for x in (F.lit(name), _children(kids))]
        return F.element_at(F.create_map(*entries), parent)

    region = _winner(key, _children(regions))
    rack = _winner(key, below(racks, region))
    return _winner(key, below(shards, rack)).cast("int")


def shard_documents(docs: DataFrame, tree: Sequence[Shard], grown: Sequence[Shard] | None = None,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every document and number the documents of each shard from 0.

    Returns ``key``, ``size`` (UTF-8 bytes plus one separator), ``text_crc32``,
    ``shard``, ``slot`` and, with a ``grown`` tree, ``grown_shard``. Null texts
    count as empty, rows with a null key share one shard, repeated rows get a
    slot each, and other input columns are left out.

    Slots are numbered inside ranges of the key's hash and shifted by the
    sizes of the ranges before, so no shard passes through one task.
    """
    hashed = F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - (SLOT_RANGES - 1).bit_length())
    keys = docs.select(F.col(key)).select(
        shard_of(F.col(key), tree).alias("shard"), hashed.alias("_range"))
    before = Window.partitionBy("shard").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = keys.groupBy("shard", "_range").count().select(
        "shard", "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))

    placed = docs.select(F.col(key), text_bytes(text).alias("_bytes")).select(
        key,
        (F.octet_length("_bytes") + 1).cast("long").alias("size"),
        F.crc32("_bytes").alias("text_crc32"),
        shard_of(F.col(key), tree).alias("shard"),
        (shard_of(F.col(key), grown) if grown else F.lit(None).cast("int")).alias("grown_shard"),
        hashed.alias("_range"))
    inside = Window.partitionBy("shard", "_range").orderBy(key, "text_crc32", "size")
    return (placed.withColumn("_n", F.row_number().over(inside) - 1)
            .join(starts, ["shard", "_range"])
            .select(key, "size", "text_crc32", "shard",
                    (F.col("_start") + F.col("_n")).cast("long").alias("slot"), "grown_shard"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents over sixteen equal shards, and where each would go with a seventeenth."""
    tree = even_tree()
    placed = shard_documents(read(spark, data_dir, "documents"), tree, grow(tree))
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"),
                         "shard", "slot", "grown_shard")
