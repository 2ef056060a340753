"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Documents whose 64-bit fingerprints differ in a few bits are linked. Links are
found without comparing all pairs: fingerprints are cut into segments, two that
are close agree nearly on at least one segment, and a lookup of every value in a
small Hamming ball around a segment finds the partner in that segment's table.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.common import read, saved, text_bytes
from triplake.llm.components import components

SHINGLE_WORDS = 3
MAX_BITS = 2
HASH_SEED = 42
# Fingerprints with one segment value from which their links are found by shared neighbours.
CROWDED = 200


def simhash(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of a UTF-8 text.

    A bit is set if more than half of the text's word shingles have it in
    their hash. A text shorter than a shingle is one shingle; without words
    the fingerprint is 0.
    """
    words = text.lower().split()  # on bytes both touch ASCII only
    if not words:
        return 0
    grams = map(b" ".join, zip(*(words[i:] for i in range(shingle)))) if len(words) >= shingle \
        else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(g, HASH_SEED) for g in grams), "<u8")
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """``key`` and ``fingerprint`` (the 64 bits as a signed long) of every row; null texts are empty."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(t.as_py(), shingle) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))],
                                             [key, "fingerprint"])

    rows = docs.select(F.col(key), text_bytes(text).alias("_text"))
    return rows.mapInArrow(each, f"`{key}` {rows.schema[key].dataType.simpleString()}, fingerprint long")


def _ball(low: int, width: int, radius: int) -> list[int]:
    """Masks that flip up to ``radius`` of ``width`` bits, counted from bit ``low``; signed longs."""
    masks = [sum(1 << b for b in flip) for r in range(radius + 1)
             for flip in combinations(range(low, low + width), r)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _segments(max_bits: int) -> list[tuple[int, int, int]]:
    """(lowest bit, width, search radius) of each segment.

    Two fingerprints that differ by more than its radius on every segment
    differ by at least the sum of (radius + 1) bits; the radii make that sum
    ``max_bits + 1``, so no closer pair is missed.
    """
    count = (max_bits + 2) // 2
    edges = [64 * i // count for i in range(count + 1)]
    radii = [1] * count
    radii[-1] = 1 if (max_bits + 1) % 2 == 0 else 0
    return [(a, b - a, r) for a, b, r in zip(edges, edges[1:], radii)]


def _near(left: str, right: str, max_bits: int) -> Column:
    return F.bit_count(F.col(left).bitwiseXOR(F.col(right))) <= max_bits


def links(prints: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``max_bits`` bits apart.

    ``prints`` has distinct values in ``fingerprint``. Segment values held by
    more than ``crowded`` fingerprints would give a number of pairs that grows
    with the square of the group. Fingerprints that look up such a value are
    linked through shared neighbours instead: two of them are close exactly if
    some 64-bit value lies about halfway between them, and only a bounded
    number of fingerprints lie that near to one value. No link is lost.
    """
    table, probes = [], []
    for n, (low, width, radius) in enumerate(_segments(max_bits)):
        window = ((1 << width) - 1) << low
        bits = F.col("fingerprint").bitwiseAND(window - (1 << 64) if window >> 63 else window)
        table.append(F.struct(F.lit(n).alias("segment"), bits.alias("value")))
        probes += [F.struct(F.lit(n).alias("segment"), bits.bitwiseXOR(F.lit(m)).alias("value"))
                   for m in _ball(low, width, radius)]
    table = prints.select(F.col("fingerprint").alias("b"), F.inline(F.array(*table)))
    probes = prints.select(F.col("fingerprint").alias("a"), F.inline(F.array(*probes)))

    full = saved(table.groupBy("segment", "value").count().filter(F.col("count") > crowded)
                 .select("segment", "value"))
    found = (probes.join(table.join(full, ["segment", "value"], "left_anti"), ["segment", "value"])
             .filter(F.col("a") != F.col("b")).filter(_near("a", "b", max_bits)).select("a", "b"))
    if full.isEmpty():
        return found

    radius = (max_bits + 1) // 2
    around = [F.col("a").bitwiseXOR(F.lit(m)) for m in _ball(0, 64, radius)]
    groups = (probes.join(full, ["segment", "value"], "left_semi").select("a").distinct()
              .select("a", F.explode(F.array(*around)).alias("middle"))
              .groupBy("middle")
              .agg(F.min(F.when(_near("a", "middle", max_bits - radius), F.col("a"))).alias("b"),
                   F.collect_set("a").alias("members"))
              .filter(F.col("b").isNotNull() & (F.size("members") > 1)))
    return found.union(groups.select(F.explode("members").alias("a"), "b").filter("a <> b").distinct())


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's fingerprint and group of near-duplicates.

    Returns ``key``, ``fingerprint`` (16 hex digits) and ``component_id``: the
    smallest key reachable over links of at most ``max_bits`` bits, the
    document's own included. Null and empty texts have fingerprint 0 and are
    linked like others; null keys never name a group unless all its keys are
    null; repeated rows are kept; other columns are left out.
    """
    docs = saved(fingerprints(docs, shingle, key, text))
    groups = saved(docs.groupBy("fingerprint").agg(F.min(key).alias("first")))
    roots = components(links(groups.select("fingerprint"), max_bits))
    rooted = groups.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("root"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(names, "root").select("fingerprint", "component_id")
    return docs.join(named, "fingerprint").select(
        key, F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups over all documents: three-word shingles, two bits."""
    return near_duplicates(read(spark, data_dir, "documents"))
